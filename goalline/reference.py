"""Reference SQL (DuckDB dialect) stating what each query returns.

Each relation has its own ``.sql`` file beside the code that computes it. The
files read the landing tables as views named ``edition_docs``,
``edition_catalog`` and ``report_requests`` and earlier relations by name;
``reference_sql(name)`` chains them into one statement with common table
expressions. The SQL is written for clarity, not scale, and serves as an
independent statement of the semantics that tests compare the Spark jobs with.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Relations in dependency order, with the folder of their SQL file.
RELATIONS = [
    ("fetch_log", "sources"),
    ("raw_editions", "sources"),
    ("match_elements", "operators"),
    ("staged_matches", "operators"),
    ("goal_elements", "operators"),
    ("tournament_names", "operators"),
    ("match_outcomes", "operators"),
    ("scoring_trends", "operators"),
    ("accepted_value_violations", "operators"),
    ("elo_matches", "operators"),
    ("elo_steps", "operators"),
]

# Queries answered by a file of their own (not a shared relation).
QUERY_FILES = {
    "rejected_fetches": "sources/rejected_fetches.sql",
    "unavailable_editions": "sources/unavailable_editions.sql",
    "load_summary": "sources/load_summary.sql",
    "read_edition_docs": "sources/describe_fetches.sql",
    "raw_editions_as_of": "sources/raw_editions_as_of.sql",
    "changed_editions_since": "sources/changed_editions.sql",
    "duplicate_fetch_rows": "sources/duplicate_fetch_rows.sql",
    "edition_fetch_history": "sources/edition_fetch_history.sql",
    "match_sides": "operators/match_sides.sql",
    "duplicate_match_keys": "operators/duplicate_match_keys.sql",
    "matches_missing_teams": "operators/matches_missing_teams.sql",
    "list_tournaments": "operators/list_tournaments.sql",
    "trend_series": "operators/trend_series.sql",
    "relative_scoring": "operators/relative_scoring.sql",
    "edition_summary": "operators/edition_summary.sql",
    "edition_progress": "operators/edition_progress.sql",
    "head_to_head": "operators/head_to_head.sql",
    "answer_requests_as_of": "plans/answer_requests_as_of.sql",
    "team_elo_ratings": "operators/team_elo_ratings.sql",
    "stream_load_counts": "sources/load_counts.sql",
}

# Queries whose result is, by definition, that of another query: the stream
# queries end equal to their batch counterparts.
SAME_AS = {
    "stream_raw_editions": "load_raw_editions",
    "stream_rejected_fetches": "rejected_fetches",
    "stream_scoring_trends": "scoring_trends",
    "stream_request_answers": "answer_requests_as_of",
}

# Final column lists for relations whose SQL carries helper columns.
RELATION_OUTPUT = {
    "load_raw_editions": ("raw_editions", "edition_id, year, fetch_id, fetched_at, payload"),
    "staged_matches": ("staged_matches", "edition_id, year, position, match_id, match_key, round, "
                       "stage, match_group, match_date, team1, team2, score1_ft, score2_ft, "
                       "score1_et, score2_et, score1_p, score2_p, played"),
    "explode_goals": ("goal_elements", "edition_id, position, match_id, match_key, side, "
                      "goal_index, team"),
    "match_outcomes": ("match_outcomes", "edition_id, year, position, match_id, match_key, stage, "
                       "match_group, round, match_date, team1, team2, goals1, goals2, winner, "
                       "loser, decided_by"),
}


def _lenient_int(path: str) -> str:
    """A JSON integer or digit string at ``path`` of element ``m``, as INTEGER."""
    return (f"CASE WHEN json_type(m, '{path}') IN ('UBIGINT', 'BIGINT') "
            f"THEN try_cast(json_extract(m, '{path}') AS INTEGER) "
            f"WHEN json_type(m, '{path}') = 'VARCHAR' "
            f"AND regexp_full_match(json_extract_string(m, '{path}'), '[0-9]+') "
            f"THEN try_cast(json_extract_string(m, '{path}') AS INTEGER) END")


_SCORES = {f"score{i + 1}_{part}": _lenient_int(f"$.score.{part}[{i}]")
           for part in ("ft", "et", "p") for i in (0, 1)}


def _body(rel_path: str) -> str:
    text = (_HERE / rel_path).read_text()
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    body = "\n".join(lines).strip().rstrip(";")
    for placeholder, expr in _SCORES.items():
        body = body.replace("{" + placeholder + "}", expr)
    return body


def _with_clause() -> str:
    ctes = [f"{name} AS (\n{_body(f'{folder}/{name}.sql')}\n)" for name, folder in RELATIONS]
    return "WITH RECURSIVE " + ",\n".join(ctes)


def reference_sql(name: str) -> str:
    """One DuckDB statement computing query ``name`` over the landing views."""
    if name in SAME_AS:
        return reference_sql(SAME_AS[name])
    if name in QUERY_FILES:
        final = _body(QUERY_FILES[name])
    elif name in RELATION_OUTPUT:
        rel, cols = RELATION_OUTPUT[name]
        final = f"SELECT {cols} FROM {rel}"
    elif name in dict(RELATIONS):
        final = f"SELECT * FROM {name}"
    else:
        raise KeyError(name)
    return f"{_with_clause()}\n{final}"


def reference_names() -> list[str]:
    names = (set(QUERY_FILES) | set(RELATION_OUTPUT) | {n for n, _ in RELATIONS} | set(SAME_AS))
    return sorted(names - {"fetch_log", "raw_editions", "match_elements", "goal_elements",
                           "quality_rules", "elo_matches", "elo_steps"})
