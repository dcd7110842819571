"""Cleaning of raw standings rows, and the audits that go with it.

The raw table holds every figure as text, as loaded from season files. The
cleaning chain, in order:

1. typing: trim text, parse whole numbers and rates (``type_standings``);
2. keep the first row of each (league_key, season, team_id) in load order;
3. drop rows missing a critical column (team name, position, goals against,
   games played), each counted under the first missing one;
4. repair a missing goals-against average from its figures;
5. flag goals-against outliers by z-score within the league-season;
6. score each row's completeness.

Business rules are reported, never used to drop rows. The rows removed in
steps 2-3 are kept apart with a reason (``clean_rejects``) and every step is
counted (``quality_report``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline import config as C
from touchline.config import DEFAULT, Settings
from touchline.functions.numeric import (
    real_number_sql,
    round_half_even,
    safe_ratio,
    trim_space_sql,
    whole_number_sql,
)
from touchline.operators.groups import LOT, PREFIX, attach_profile, in_lots, join_on_keys, load_key, packed_row_id

# Reasons a raw row is removed, in the order they are checked.
DUPLICATE = "duplicate"
NULL_REASONS = tuple(f"null_{c}" for c in C.CRITICAL_COLUMNS)


def type_standings(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed raw standings: two projections, no row removed.

    Text is trimmed of Unicode white space; whole-number figures accept
    ``12``, `` 12 `` and ``12.0`` and give NULL for fractions, ``NaN``,
    ``n/a``, empty text and junk; rates parse as doubles with NaN as NULL.
    Load-order columns (``loaded_at``, ``row_id``) and any ``keep`` columns
    are carried along when present.
    """
    present = set(raw.columns)
    dtypes = dict(raw.dtypes)
    carried = ("row_id", "source_file", "ingest_seq", "loaded_at") + tuple(
        c for c in keep if c not in C.RAW_COLUMNS
    )
    carried = tuple(c for c in dict.fromkeys(carried) if c in present)
    whole = {c for c in C.RAW_COLUMNS if c in C.INTEGER_FIGURES or c in ("season", "team_id")}
    # Figures stored in their own numeric type need no parsing.
    text_figures = {c for c in whole if dtypes.get(c) not in ("bigint", "int", "smallint")} | {
        c for c in C.RATE_FIGURES if dtypes.get(c) not in ("double", "float")
    }
    # Two projections written as SQL text (a single parse instead of one call
    # per expression node): the first trims, the second parses the trimmed
    # text. Kept apart, each stays small enough in generated code for the
    # JVM to compile it; as one projection over every figure it would not be.
    trim = [f"`{c}`" for c in carried]
    for c in C.RAW_COLUMNS:
        if c not in present:
            continue
        trim.append(f"{trim_space_sql(c)} AS `{c}`" if c in C.TEXT_COLUMNS or c in text_figures else f"`{c}`")
    trimmed = raw.selectExpr(*trim)
    out = [f"`{c}`" for c in carried]
    for c in C.RAW_COLUMNS:
        if c not in present:
            continue
        if c in whole:
            out.append(f"{whole_number_sql(c, trimmed=True)} AS `{c}`" if c in text_figures else f"CAST(`{c}` AS BIGINT) AS `{c}`")
        elif c in C.RATE_FIGURES:
            out.append(
                f"{real_number_sql(c, trimmed=True)} AS `{c}`"
                if c in text_figures
                else f"CASE WHEN NOT isnan(`{c}`) THEN CAST(`{c}` AS DOUBLE) END AS `{c}`"
            )
        else:
            out.append(f"`{c}`")
    return trimmed.selectExpr(*out)


def triage_rows(typed: DataFrame, order: tuple[str, ...] = C.LOAD_ORDER) -> DataFrame:
    """Typed rows with ``reason`` (NULL when the row is kept) and ``kept_row_id``.

    The first row of each natural key in load order is found with a grouped
    minimum, which holds one number for a key however many copies it has; the
    result is joined back by key. Rows are dealt out by league-season for
    both, and stay so for the steps that follow.
    """
    reason: Column = F.lit(None).cast("string")
    for c, why in reversed(list(zip(C.CRITICAL_COLUMNS, NULL_REASONS))):
        reason = F.when(F.col(c).isNull(), F.lit(why)).otherwise(reason)
    columns = typed.columns
    # Told before rows are dealt out, so that a job after the reasons alone need not move the figures.
    typed = in_lots(typed.withColumn("__missing", reason))
    key = load_key(typed, order)
    packed = dict(typed.select(key.alias("key")).dtypes)["key"].startswith("decimal")
    if not packed:
        # The row id rides last in the key, to name the kept row (and break ties).
        key = F.struct(*[F.col(c) for c in order], F.col("row_id").alias("__rid"))
    found_by = [LOT, *C.NATURAL_KEY]
    firsts = typed.groupBy(*found_by).agg(F.min(key).alias("__first"))
    tagged = join_on_keys(typed, firsts, found_by, how="left")
    is_dup = key != F.col("__first")
    return tagged.select(
        *dict.fromkeys([*columns, LOT]),
        F.when(is_dup, F.lit(DUPLICATE)).otherwise(F.col("__missing")).alias("reason"),
        F.when(is_dup, packed_row_id("__first") if packed else F.col("__first.__rid")).alias("kept_row_id"),
    )


def reload_corrections(raw: DataFrame) -> DataFrame:
    """The figures in which later copies of a row differ from the first one, which cleaning keeps.

    One row per copy and figure: ``row_id``, ``kept_row_id``, ``figure``,
    ``kept_value`` and ``later_value``. A null differs from any number. Rows
    without a season or a team id are left out, as they may be different
    teams. The first copy's figures come out of the aggregate that finds it,
    so the later copies meet them in one join.
    """
    typed = type_standings(raw).where("season IS NOT NULL AND team_id IS NOT NULL")
    figures = [c for c in C.INTEGER_FIGURES if c not in ("is_champion", "is_top4")]
    first = F.min_by(F.struct("row_id", *figures), load_key(typed, C.LOAD_ORDER)).alias("__first")
    # Only keys with more than one row have anything to compare.
    copied = typed.groupBy(*C.NATURAL_KEY).agg(F.count("*").alias("__rows"), first).where("__rows > 1").drop("__rows")
    later = join_on_keys(typed, copied, C.NATURAL_KEY, how="inner").where("row_id <> __first.row_id")
    pairs = F.array(
        *[F.struct(F.lit(c).alias("figure"), F.col(f"__first.{c}").alias("kept_value"), F.col(c).alias("later_value")) for c in figures]
    )
    compared = later.select("row_id", F.col("__first.row_id").alias("kept_row_id"), F.inline(pairs))
    return compared.where("NOT kept_value <=> later_value")


def repair_rates(df: DataFrame) -> DataFrame:
    """Fill a missing goals-against average from goals against / games played (3 dp)."""
    fill = F.when(
        F.col("goals_against_avg").isNull() & (F.col("games_played") > 0),
        round_half_even(safe_ratio("goals_against", "games_played"), 3),
    )
    return df.withColumns(
        {
            "goals_against_avg": F.coalesce(F.col("goals_against_avg"), fill),
            "__repaired": fill.isNotNull(),
        }
    )


def flag_outliers(
    df: DataFrame,
    column: str = "goals_against",
    threshold: float = DEFAULT.outlier_threshold,
    keys: tuple[str, ...] = C.GROUP_KEYS,
) -> DataFrame:
    """Add ``{column}_zscore`` within the group and ``{column}_is_outlier`` (|z| > threshold).

    The z-score uses the sample standard deviation and is 0 when that is 0
    or undefined (a one-row group). Rows are kept. For goals against over
    league-seasons the group figures come from the shared profile join
    (``attach_profile``); other columns and keys use a grouped aggregate.
    """
    if column == "goals_against" and tuple(keys) == C.GROUP_KEYS:
        profiled = df if PREFIX + "sd" in df.columns else attach_profile(_with_rates(df))
        mean, sd = F.col(PREFIX + "mean"), F.col(PREFIX + "sd")
        out = profiled
    else:
        stats = df.groupBy(*keys).agg(
            F.avg(column).alias("__mean"), F.stddev_samp(column).alias("__sd")
        )
        out = join_on_keys(df, stats, keys)
        mean, sd = F.col("__mean"), F.col("__sd")
    z = F.when(sd > 0, (F.col(column) - mean) / sd).otherwise(
        F.when(F.col(column).isNotNull(), F.lit(0.0))
    )
    out = out.withColumns(
        {f"{column}_zscore": z, f"{column}_is_outlier": F.abs(z) > F.lit(float(threshold))}
    )
    return out.drop("__mean", "__sd")


def _with_rates(df: DataFrame) -> DataFrame:
    """Rows with the per-game rates the group profile needs (3 dp, NULL for no games)."""
    if "win_rate" in df.columns:
        return df
    return df.withColumns(
        {
            "points_per_game": round_half_even(safe_ratio("points", "games_played"), 3),
            "win_rate": round_half_even(safe_ratio("wins", "games_played"), 3),
        }
    )


def completeness_score(df: DataFrame, columns: tuple[str, ...] = C.COMPLETENESS_COLUMNS) -> DataFrame:
    """Share of ``columns`` (those present) that are not NULL, 2 dp."""
    cols = [c for c in columns if c in df.columns]
    present = sum((F.col(c).isNotNull().cast("int") for c in cols), F.lit(0))
    return df.withColumn(
        "completeness_score", round_half_even(present / F.lit(float(len(cols))), 2)
    )


def clean_with_order(
    raw: DataFrame, settings: Settings = DEFAULT, order: tuple[str, ...] = C.LOAD_ORDER
) -> DataFrame:
    """Clean standings keeping ``loaded_at``, ``__repaired``, per-game rates and the group profile.

    The extra columns let the feature step reuse this plan's one join of
    rows with their league-season profile instead of computing another.
    """
    triaged = triage_rows(type_standings(raw, keep=order), order)
    return _cleaned(kept_rows(triaged), settings, order)


def clean_beside_rejects(
    raw: DataFrame, settings: Settings = DEFAULT, order: tuple[str, ...] = C.LOAD_ORDER
) -> DataFrame:
    """All typed rows with ``reason`` and ``kept_row_id``; those without a reason are the rows of ``clean_with_order``.

    For jobs that store both the clean and the rejected rows: each raw row is
    read and dealt out once for the two. A rejected row counts in no figure.
    """
    triaged = triage_rows(type_standings(raw, keep=order), order)
    return _cleaned(triaged, settings, order, counted=F.col("reason").isNull())


def kept_rows(triaged: DataFrame) -> DataFrame:
    """The triaged rows that cleaning keeps."""
    return triaged.filter(F.col("reason").isNull()).drop("reason", "kept_row_id")


def _cleaned(rows: DataFrame, settings: Settings, order: tuple[str, ...], counted: Column | None = None) -> DataFrame:
    """Rows with repaired and per-game rates, group profile, outlier flags and completeness."""
    profiled = attach_profile(_with_rates(repair_rates(rows)), order, counted)
    return completeness_score(flag_outliers(profiled, threshold=settings.outlier_threshold))


def clean_standings(raw: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Clean standings rows in the published column order (see the module notes)."""
    return clean_with_order(raw, settings).select(*C.CLEAN_COLUMNS)


def clean_rejects(raw: DataFrame, order: tuple[str, ...] = C.LOAD_ORDER) -> DataFrame:
    """Quarantine list: every raw row that cleaning removes, with its reason.

    ``kept_row_id`` names, for a duplicate, the first row of its key (which
    may itself be removed later for a missing value).
    """
    return (
        triage_rows(type_standings(raw, keep=order), order)
        .filter(F.col("reason").isNotNull())
        .select("row_id", "reason", "kept_row_id")
    )


def rule_checks(settings: Settings = DEFAULT) -> list[tuple[str, Column]]:
    """Business rules of a clean standings row: (name, condition that breaks it)."""
    seasons = [int(s) for s in settings.expected_seasons]
    return [
        (
            "bad_position",
            (F.col("position") < 1) | (F.col("position") > settings.max_position),
        ),
        ("negative_ga", F.col("goals_against") < 0),
        ("zero_games", F.col("games_played") <= 0),
        (
            "unexpected_season",
            ~F.coalesce(F.col("season").isin(seasons), F.lit(False)),
        ),
    ]


def rule_violations(clean: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per (clean row, broken rule); no row is removed from the clean table."""
    broken = F.array_compact(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rule_checks(settings)])
    )
    return clean.select("row_id", F.explode(broken).alias("rule"))


def quality_report(raw: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row of counts: what cleaning removed, repaired and found.

    Two single-pass aggregates: one over the triaged raw rows (removals) and
    one over the clean rows (repairs, rule breaks, outliers).
    """
    triaged = triage_rows(type_standings(raw))
    clean = flag_outliers(_with_rates(repair_rates(kept_rows(triaged))), threshold=settings.outlier_threshold)
    return report_counts(triaged, clean, settings)


def removal_counts() -> list[Column]:
    """Aggregates over triaged raw rows: how many there are, and how many go for each reason."""
    return [
        F.count(F.lit(1)).alias("initial_rows"),
        F.count_if(F.col("reason") == DUPLICATE).alias("duplicates"),
        *[F.count_if(F.col("reason") == why).alias(f"{c}_dropped") for c, why in zip(C.CRITICAL_COLUMNS, NULL_REASONS)],
    ]


def finding_counts(settings: Settings = DEFAULT) -> list[Column]:
    """Aggregates over clean rows (with ``__repaired``): repairs, broken rules and outliers."""
    return [
        F.count(F.lit(1)).alias("final_rows"),
        F.count_if(F.col("__repaired")).alias("recomputed"),
        *[F.count_if(cond).alias(name) for name, cond in rule_checks(settings)],
        F.count_if(F.col("goals_against_is_outlier")).alias("outliers"),
    ]


def report_counts(triaged: DataFrame, clean: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The quality report from triaged raw rows (with ``reason``) and clean rows (with ``__repaired``)."""
    removed, found = triaged.agg(*removal_counts()), clean.agg(*finding_counts(settings))
    one = F.lit(1).alias("__one")
    report = removed.select("*", one).join(found.select("*", one), "__one").drop("__one")
    return report.select(
        *[F.col(c).cast("bigint") for c in ("initial_rows", "final_rows")],
        (F.col("initial_rows") - F.col("final_rows")).cast("bigint").alias("rows_dropped"),
        *[F.col(c).cast("bigint") for c in REPORT_COUNTS],
    )


REPORT_COUNTS = (
    "duplicates",
    "team_name_dropped",
    "position_dropped",
    "goals_against_dropped",
    "games_played_dropped",
    "recomputed",
    "bad_position",
    "negative_ga",
    "zero_games",
    "unexpected_season",
    "outliers",
)


def outlier_review(clean: DataFrame) -> DataFrame:
    """Clean rows flagged as goals-against outliers, for a person to review."""
    return clean.filter(F.col("goals_against_is_outlier")).select(
        "row_id",
        "league_key",
        "season_label",
        "team_name",
        "position",
        "goals_against",
        "goals_against_zscore",
    )


def null_audit(typed: DataFrame) -> DataFrame:
    """Null count and percentage (2 dp) of each column of ``typed`` that has any."""
    cols = typed.columns
    counts = typed.agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count_if(F.col(c).isNull()).alias(f"__null_{i}") for i, c in enumerate(cols)],
    )
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"__null_{i}").alias("null_count"))
             for i, c in enumerate(cols)]
    long = counts.select("__n", F.explode(F.array(*pairs)).alias("p"))
    return long.select(
        F.col("p.column_name").alias("column_name"),
        F.col("p.null_count").cast("bigint").alias("null_count"),
        round_half_even(
            F.try_divide(F.col("p.null_count") * F.lit(100.0), F.col("__n")), 2
        ).alias("null_pct"),
    ).filter(F.col("null_count") > 0)
