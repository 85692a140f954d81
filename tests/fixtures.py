"""Hand-written edition documents and helpers that turn them into landed
fetch rows. All teams, players and documents are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from goalline import schemas

GOLDEN = {
    1934: {"name": "Cup 1934", "matches": [
        {"round": "Final", "date": "1934-06-01", "team1": "Alba", "team2": "Dune",
         "score": {"ft": [1, 1], "et": [1, 1]}},
        {"round": "Final replay", "date": "1934-06-02", "team1": "Alba", "team2": "Dune",
         "score": {"ft": [1, 0]}}]},
    1974: {"name": "Cup 1974", "matches": [
        {"round": "Day 1", "group": "Group 1", "date": "1974-06-01", "team1": "Alba", "team2": "Brio",
         "score": {"ft": [1, 0]}},
        {"round": "Day 2", "group": "Group A", "date": "1974-06-02", "team1": "Brio", "team2": "Alba",
         "score": {"ft": [2, 2]}},
        {"round": "Final", "date": "1974-06-03", "team1": "Brio", "team2": "Alba",
         "score": {"ft": [1, 0]}}]},
    1990: {"name": "Cup 1990", "matches": [
        {"round": "Day 1", "group": "Group A", "date": "1990-06-01", "team1": "Alba", "team2": "Brio",
         "score": {"ft": [2, 0]},
         "goals1": [{"name": "Ada", "minute": 10}, {"name": "Ada", "minute": 55, "penalty": True}],
         "goals2": []},
        {"round": "Day 2", "group": "Group A", "date": "1990-06-02", "team1": "Alba", "team2": "Cora",
         "score": {"ft": [1, 1]},
         "goals1": [{"name": "Cy", "minute": 30, "owngoal": True}],
         "goals2": [{"name": "Cy", "minute": "90+2"}]},
        {"round": "Day 3", "group": "Group A", "date": "1990-06-03", "team1": "Brio", "team2": "Cora",
         "score": {"ft": [1, 0]}, "goals1": [{"name": "Bo", "minute": 45, "offset": 1}]},
        {"round": "Semi-final", "date": "1990-06-04", "team1": "Alba", "team2": "Cora",
         "score": {"ft": [1, 1], "et": [1, 2]}},
        {"round": "Final", "date": "1990-06-05", "team1": "Brio", "team2": "Cora",
         "score": {"ft": [0, 0], "et": [0, 0], "p": [3, 4]}}]},
    1994: {"matches": [
        {"round": "Day 1", "group": "Group A", "date": "1994-06-01", "team1": "Alba", "team2": "Cora",
         "score": {"ft": [3, 0]}},
        {"round": "Day 1", "group": "Group B", "date": "1994-06-01", "team1": "Brio", "team2": "Dune",
         "score": {"ft": [1, 0]}},
        {"num": 73, "round": "Final", "date": "1994-06-03", "team1": "Alba", "team2": "Brio",
         "score": {"ft": [0, 1]}},
        {"round": "Third place", "date": "TBD", "team1": "Cora", "team2": "Dune"}]},
}

BASE = dt.datetime(2025, 1, 1)


def fetch_row(fetch_id, edition_id, year, payload, status=200, fetched=0, landed=None):
    """One landed fetch row; ``fetched`` and ``landed`` are hours after BASE."""
    text = payload if payload is None or isinstance(payload, str) else json.dumps(payload)
    landed = fetched if landed is None else landed
    return (fetch_id, edition_id, year, f"feeds/t/{year}/edition.json",
            BASE + dt.timedelta(hours=fetched), BASE + dt.timedelta(hours=landed), status, text)


def docs_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.EDITION_DOCS)


def golden_docs(spark):
    rows = [fetch_row(100 + i, year, year, doc, fetched=i)
            for i, (year, doc) in enumerate(sorted(GOLDEN.items()))]
    return docs_frame(spark, rows)


def catalog_frame(spark, rows):
    return spark.createDataFrame(
        [(e, f"C-{e}", comp, y, None, f"feeds/t/{y}/edition.json", BASE) for e, comp, y in rows],
        schemas.EDITION_CATALOG)


def golden_catalog(spark):
    return catalog_frame(spark, [(y, "World Cup", y) for y in GOLDEN])
