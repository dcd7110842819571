"""Request keys of the standings API cache."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.numeric import col

ENDPOINT = "standings"


def payload_key(league_id: str | Column, season: str | Column) -> Column:
    """Lower-case MD5 hex naming a request's cached answer.

    The hashed text is the endpoint followed by the key-sorted parameters as
    JSON with one space after each colon and comma, for example
    ``standings{"league": 39, "season": 2023}``. ``to_json`` would drop the
    spaces, so the text is formatted directly.
    """
    text = F.format_string(
        ENDPOINT + '{"league": %d, "season": %d}', col(league_id), col(season)
    )
    return F.md5(text)


def cache_file_name(key: str | Column) -> Column:
    """Cache file of a payload key, ``cache/{key}.json``."""
    return F.concat(F.lit("cache/"), col(key), F.lit(".json"))
