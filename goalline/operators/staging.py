"""Flattening documents into typed match and goal tables.

Every function takes the raw layer (one row per document with ``edition_id``,
``year`` and ``payload``) or a table derived from it. Other columns of the
raw input (for example ``fetch_id`` when several fetches of an edition are
staged at once) are carried through, so the same code stages the current
documents and the whole fetch history.

A document is parsed once into a variant and exploded; the payload text is
dropped before the explosion so it never multiplies with the matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalline.functions import json as J

_NOT_CARRIED = {"payload", "match_count", "v", "m", "g"}


def _carried(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in _NOT_CARRIED]


def match_elements(raw: DataFrame) -> DataFrame:
    """One row per element of ``matches``, with the element as variant ``m``.

    ``position`` is the 1-based place in the array; ``match_id`` is ``num``
    when it is a JSON integer or a digit string, else the position;
    ``match_key`` is ``edition_id-match_id``.
    """
    carry = _carried(raw)
    exploded = raw.select(
        *carry, F.posexplode(J.member_array(J.parse(F.col("payload")), "$.matches")).alias("_pos", "m"))
    position = (F.col("_pos") + 1).cast("int")
    match_id = F.coalesce(J.lenient_integer(F.col("m"), "$.num", "bigint"), position.cast("bigint"))
    return (exploded
            .withColumn("position", position)
            .withColumn("match_id", match_id)
            .withColumn("match_key", F.concat(F.col("edition_id").cast("string"), F.lit("-"),
                                              F.col("match_id").cast("string")))
            .drop("_pos"))


def explode_matches(raw: DataFrame) -> DataFrame:
    """Match elements with their position and derived identifiers."""
    return match_elements(raw).select("edition_id", "year", "position", "match_id", "match_key")


def _score(m, part: str, index: int):
    return J.lenient_integer(m, f"$.score.{part}[{index}]", "int")


def stage_matches(elements: DataFrame) -> DataFrame:
    """Types each match element. Keeps ``m`` (and carried columns) for goals."""
    m = F.col("m")
    return elements.select(
        "*",
        J.member_text(m, "$.round").alias("round"),
        F.when(J.member_exists(m, "$.group"), F.lit("group")).otherwise(F.lit("knockout")).alias("stage"),
        J.member_text(m, "$.group").alias("match_group"),
        J.full_date(J.member_text(m, "$.date")).alias("match_date"),
        J.member_text(m, "$.team1").alias("team1"),
        J.member_text(m, "$.team2").alias("team2"),
        _score(m, "ft", 0).alias("score1_ft"), _score(m, "ft", 1).alias("score2_ft"),
        _score(m, "et", 0).alias("score1_et"), _score(m, "et", 1).alias("score2_et"),
        _score(m, "p", 0).alias("score1_p"), _score(m, "p", 1).alias("score2_p"),
        J.member_exists(m, "$.score").alias("played"),
    )


STAGED_MATCH_COLUMNS = [
    "edition_id", "year", "position", "match_id", "match_key", "round", "stage", "match_group",
    "match_date", "team1", "team2", "score1_ft", "score2_ft", "score1_et", "score2_et",
    "score1_p", "score2_p", "played",
]


def staged_matches(raw: DataFrame) -> DataFrame:
    """The typed match table, one row per match element, played or not."""
    return stage_matches(match_elements(raw)).select(*STAGED_MATCH_COLUMNS)


def with_goal_lists(staged: DataFrame) -> DataFrame:
    """Keep only the two goal lists of each match element and drop ``m``, so
    a persisted match table does not hold whole parsed elements."""
    m = F.col("m")
    return (staged.withColumn("goals1_list", J.member_array(m, "$.goals1"))
            .withColumn("goals2_list", J.member_array(m, "$.goals2"))
            .drop("m"))


def goal_elements(staged: DataFrame) -> DataFrame:
    """One row per listed goal, with the goal as variant ``g``.

    Side 1 pairs ``team1`` with ``goals1``, side 2 ``team2`` with ``goals2``;
    an absent, null, empty or non-array list gives no rows. ``staged`` holds
    either the match element ``m`` or the lists from ``with_goal_lists``.
    """
    if "m" in staged.columns:
        staged = with_goal_lists(staged)
    carry = [c for c in ("edition_id", "year", "fetch_id") if c in staged.columns]
    sides = F.array(
        F.struct(F.lit(1).alias("side"), F.col("team1").alias("team"),
                 F.col("goals1_list").alias("goals")),
        F.struct(F.lit(2).alias("side"), F.col("team2").alias("team"),
                 F.col("goals2_list").alias("goals")),
    )
    per_side = staged.select(*carry, "position", "match_id", "match_key", F.inline(sides))
    return (per_side
            .select(*carry, "position", "match_id", "match_key", "side", "team",
                    F.posexplode("goals").alias("_gi", "g"))
            .withColumn("goal_index", (F.col("_gi") + 1).cast("int"))
            .drop("_gi"))


def explode_goals(raw: DataFrame) -> DataFrame:
    """One row per goal event with its side, 1-based index and team."""
    goals = goal_elements(stage_matches(match_elements(raw)))
    return goals.select("edition_id", "position", "match_id", "match_key", "side",
                        "goal_index", "team")


def minute_columns(minute_raw):
    """``minute`` from the leading digits, ``stoppage_offset`` from a trailing
    ``+n``; both NULL when absent."""
    minute = F.regexp_extract(minute_raw, r"^([0-9]+)", 1).try_cast("int")
    offset = F.regexp_extract(minute_raw, r"\+([0-9]+)$", 1).try_cast("int")
    return minute, offset


def stage_goals(goals: DataFrame) -> DataFrame:
    """Types goal elements: key, scorer, minutes and flags."""
    g = F.col("g")
    raw_minute = J.member_text(g, "$.minute")
    minute, offset = minute_columns(raw_minute)
    return goals.select(
        "*",
        F.concat(F.col("match_key"), F.lit("-"), F.col("side").cast("string"), F.lit("-"),
                 F.col("goal_index").cast("string")).alias("goal_key"),
        J.member_text(g, "$.name").alias("scorer"),
        raw_minute.alias("minute_raw"),
        minute.alias("minute"),
        offset.alias("stoppage_offset"),
        J.json_true(g, "$.penalty").alias("is_penalty"),
        J.json_true(g, "$.owngoal").alias("is_owngoal"),
    )


STAGED_GOAL_COLUMNS = [
    "edition_id", "year", "position", "side", "goal_index", "match_id", "match_key", "goal_key",
    "team", "scorer", "minute_raw", "minute", "stoppage_offset", "is_penalty", "is_owngoal",
]


def staged_goals(raw: DataFrame) -> DataFrame:
    """The goal fact table, including goals of unplayed matches."""
    return stage_goals(goal_elements(stage_matches(match_elements(raw)))).select(*STAGED_GOAL_COLUMNS)


def goal_minutes(raw: DataFrame) -> DataFrame:
    """Each goal's minute as raw text, minute and stoppage offset."""
    return stage_goals(goal_elements(stage_matches(match_elements(raw)))).select(
        "edition_id", "position", "side", "goal_index", "minute_raw", "minute", "stoppage_offset")


def tournament_names(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Edition names: the document's ``name``, else ``<competition> <year>``
    from the catalog, else NULL when the catalog does not list the edition."""
    name = J.member_text(J.parse(F.col("payload")), "$.name")
    docs = raw.select("edition_id", "year", name.alias("doc_name"))
    listed = catalog.select("edition_id", "competition")
    return (docs.join(listed, "edition_id", "left")
            .select("edition_id", "year",
                    F.coalesce(F.col("doc_name"),
                               F.concat(F.col("competition"), F.lit(" "),
                                        F.col("year").cast("string"))).alias("name")))
