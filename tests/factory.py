"""Raw standings rows for the tests, added up from match results.

Every team meets every other at home and away. The scores follow from the two
teams' numbers by a small rule made up for the tests, so a league of any size
can be played. Points may be deducted, and teams level on points, goal
difference and goals scored share a position.
"""

from __future__ import annotations

import datetime as dt

RAW_SCHEMA = (
    "row_id bigint, source_file string, ingest_seq bigint, loaded_at timestamp_ntz, league_key string, "
    "league_name string, country string, season bigint, season_label string, team_id bigint, team_name string, "
    "position string, points string, is_champion string, is_top4 string, games_played string, wins string, "
    "draws string, losses string, goals_for string, goals_for_avg string, goals_against string, goal_diff string, "
    "goals_against_avg string, goals_against_home string, goals_against_away string"
)
COLUMNS = [c.split()[0] for c in RAW_SCHEMA.split(", ")]


def play(teams: int) -> list[tuple[int, int, int, int]]:
    """(home team, away team, home goals, away goals) of a full season."""
    pairs = [(h, a) for h in range(1, teams + 1) for a in range(1, teams + 1) if h != a]
    return [(h, a, (5 * a + h) % 4, (h * a + a) % 3) for h, a in pairs]


def standings(results: list[tuple[int, int, int, int]], deducted: dict[int, int] | None = None) -> list[dict]:
    """The final table, best team first."""
    table: dict[int, dict] = {}
    for home, away, scored, conceded in results:
        for team, own, other, place in ((home, scored, conceded, "home"), (away, conceded, scored, "away")):
            row = table.setdefault(
                team, dict.fromkeys(("wins", "draws", "losses", "goals_for", "home", "away"), 0) | {"team_id": team}
            )
            row["wins" if own > other else "draws" if own == other else "losses"] += 1
            row["goals_for"] += own
            row[place] += other
    for team, row in table.items():
        row["points"] = 3 * row["wins"] + row["draws"] - (deducted or {}).get(team, 0)
        row["rank_by"] = (-row["points"], row["home"] + row["away"] - row["goals_for"], -row["goals_for"])
    ordered = sorted(table.values(), key=lambda row: (row["rank_by"], row["team_id"]))
    for row in ordered:
        row["position"] = 1 + sum(other["rank_by"] < row["rank_by"] for other in ordered)
    return ordered


def league_rows(
    teams: int, season: int | None = 2004, start_id: int = 0, deducted: dict[int, int] | None = None
) -> list[dict]:
    """A season's rows as text figures, numbered from ``start_id`` in table order."""
    # One team alone plays nobody; it gets the figures of a league of two.
    table = standings(play(max(teams, 2)), deducted)[:teams]
    rows = []
    for place, team in enumerate(table):
        played = team["wins"] + team["draws"] + team["losses"]
        against = team["home"] + team["away"]
        row = {
            "row_id": start_id + place,
            "source_file": "lake.csv",
            "ingest_seq": place,
            "loaded_at": dt.datetime(2015, 6, 1, 12) + dt.timedelta(minutes=start_id + place),
            "league_key": "LAKE",
            "league_name": "Lake District League",
            "country": "Nowhere",
            "season": season,
            "season_label": str(season),
            "team_id": team["team_id"],
            "team_name": f"Village {team['team_id']}",
        }
        figures = {name: team[name] for name in ("position", "points", "wins", "draws", "losses", "goals_for")} | {
            "is_champion": int(team["position"] == 1),
            "is_top4": int(team["position"] <= 4),
            "games_played": played,
            "goals_against": against,
            "goal_diff": team["goals_for"] - against,
            "goals_for_avg": round(team["goals_for"] / played, 3),
            "goals_against_avg": round(against / played, 3),
            "goals_against_home": team["home"],
            "goals_against_away": team["away"],
        }
        rows.append(row | {name: str(value) for name, value in figures.items()})
    return rows


def frame(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r[c] for c in COLUMNS) for r in rows], RAW_SCHEMA)
