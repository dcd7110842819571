"""Jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

These are the entry points a data team schedules. Each reads the stored
tables it needs (``standings_raw``, ``payloads``, ``leagues``) from
``data_dir`` and returns a DataFrame; no rows are collected. Jobs whose result
is a table of the processing chain store it in a new folder below the shared
scratch folder and return the stored table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import config as C
from touchline.config import DEFAULT, Settings
from touchline.functions.numeric import trim_space
from touchline.operators import charts, cleaning, features, findings, ingest, model, names, profiling, resampling, statistics, summary, titles
from touchline.plans import csv_tables, pipeline, refresh
from touchline.session import job_path, scratch_path
from touchline.sources import payload_fields
from touchline.sources import payloads as payload_sources
from touchline.sources.tables import read_table, stored


def raw_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "standings_raw")


def leagues_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "leagues")


def payloads_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payloads")


def feature_rows(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT, yearly: bool = True) -> DataFrame:
    """Feature rows with their load order, from the stored raw standings; without ``yearly``, all but the change on the year before."""
    rows = features.features_from_raw(raw_standings(spark, data_dir), settings, yearly=yearly)
    return rows.select(*_feature_columns(yearly), "loaded_at")


def _feature_columns(yearly: bool = True) -> list[str]:
    return [c for c in C.FEATURE_COLUMNS if yearly or c != "ga_change_yoy"]


def summary_rows(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    return summary.hypothesis_summary(feature_rows(spark, data_dir, settings, yearly=False), settings.top_n)


def clean_rows(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Clean standings in the published column order."""
    return cleaning.clean_standings(raw_standings(spark, data_dir), settings)


def ingested_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw standings rows of the current accepted payloads."""
    return ingest.ingest_standings(payloads_table(spark, data_dir), leagues_table(spark, data_dir))


# -- cleaning ---------------------------------------------------------------


def clean_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, de-duplicated, complete standings rows with outlier flags and completeness.

    The removed rows and the quality report are stored beside the clean table.
    """
    return spark.read.parquet(pipeline.store_clean(raw_standings(spark, data_dir), scratch_path(spark, "tables"))["clean"])


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of counts of what cleaning removed, repaired and found."""
    return cleaning.quality_report(raw_standings(spark, data_dir))


def clean_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows removed by cleaning, with the reason."""
    return cleaning.clean_rejects(raw_standings(spark, data_dir))


def reload_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The figures in which reloaded rows differ from the first copy, which cleaning keeps."""
    return cleaning.reload_corrections(raw_standings(spark, data_dir))


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows breaking a business rule, one row per rule broken."""
    return cleaning.rule_violations(clean_rows(spark, data_dir))


def outlier_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows flagged as goals-against outliers in their league-season."""
    return cleaning.outlier_review(clean_rows(spark, data_dir))


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts per column of the typed raw standings."""
    return cleaning.null_audit(cleaning.type_standings(raw_standings(spark, data_dir)))


# -- features and summary ---------------------------------------------------


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean standings with defensive ranks, medians, rates, efficiency and yearly change, stored by league, team and season."""
    return spark.read.parquet(pipeline.write_features_sorted(feature_rows(spark, data_dir), scratch_path(spark, "tables")))


def hypothesis_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per league-season: the champion and how its defence ranked."""
    return stored(summary_rows(spark, data_dir), "hypothesis_summary")


def top_n_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows of teams finishing in the top four places."""
    return summary.top_n_rows(_features(spark, data_dir, yearly=True))


def champions_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champions of every league-season with goals against and defensive rank."""
    return summary.champions_list(_features(spark, data_dir))


def attach_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary rows with the league dimension's name, country, display name and order."""
    return summary.attach_league(summary_rows(spark, data_dir), leagues_table(spark, data_dir))


def analysis_complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows complete in the classifier's inputs and target, as doubles."""
    return summary.complete_cases(_features(spark, data_dir))


def _features(spark: SparkSession, data_dir: str, yearly: bool = False) -> DataFrame:
    return feature_rows(spark, data_dir, yearly=yearly).drop("loaded_at")


def _stored_features(spark: SparkSession, data_dir: str, columns: Iterable[str]) -> DataFrame:
    """Feature rows for a job that reads them several times; only the ``columns`` it needs are moved and stored."""
    return stored(feature_rows(spark, data_dir, yearly=False).select(*dict.fromkeys(columns)), "feature_rows")


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary_rows(spark, data_dir)


# -- profiling ----------------------------------------------------------------


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of each numeric clean column."""
    return profiling.describe_numeric(clean_rows(spark, data_dir))


def coverage_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams per observed league and season, zero-filled."""
    return profiling.coverage_matrix(clean_rows(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed league-seasons with no clean rows."""
    return profiling.coverage_gaps(clean_rows(spark, data_dir))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, column types and first five rows of the raw standings."""
    return profiling.preview(raw_standings(spark, data_dir))


def approx_ga_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate goals-against quartiles per league."""
    return profiling.approx_quartiles(_features(spark, data_dir))


def approx_team_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct teams each league has fielded."""
    return profiling.approx_team_counts(raw_standings(spark, data_dir))


# -- findings and statistics --------------------------------------------------


def title_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of titles won by the best and by a top-three defence."""
    return findings.title_hit_rates(_summary(spark, data_dir))


def league_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league hit rate, mean champion defensive rank and goals against."""
    return findings.league_breakdown(_summary(spark, data_dir))


def top3_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per configured league, % of titles with a top-three defence."""
    return findings.top3_share(_summary(spark, data_dir), leagues_table(spark, data_dir))


def avg_champion_ga(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean champion goals against per league, ranked."""
    return findings.avg_champion_ga(_summary(spark, data_dir))


def defence_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title labelled with the champion's defensive tier."""
    return findings.defence_tiers(_summary(spark, data_dir))


def tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles per league by defensive tier."""
    return findings.tier_counts(_summary(spark, data_dir))


def champion_ga_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champion goals against by season for leagues with two or more titles."""
    return findings.champion_ga_trend(_summary(spark, data_dir))


def spearman_by_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league rank correlation of defensive rank and position."""
    return statistics.spearman_by_league(_features(spark, data_dir))


def spearman_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league, a 95% bootstrap interval for the rank correlation of defensive rank and position."""
    return resampling.spearman_bootstrap(_features(spark, data_dir))


def finish_by_defensive_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each defensive rank, how often a team with it won the title or finished in the top four."""
    return findings.finish_by_defensive_rank(_features(spark, data_dir))


def defence_or_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league, whether titles go to the best defence, the best attack, both or neither."""
    return titles.defence_or_attack(_stored_features(spark, data_dir, titles.RANK_INPUTS))


def title_chance_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the best defence wins more titles than chance would give it, per league and overall."""
    feats = _stored_features(spark, data_dir, summary.SUMMARY_INPUTS)
    return titles.title_chance_test(feats, summary.hypothesis_summary(feats))


def title_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league over files and API seasons, how far one team dominates the titles and the best-defence finding."""
    merged = stored(ingest.merged_load_order(_merged_rows(spark, data_dir)), "standings_raw_merged")
    return titles.title_dominance(features.features_from_raw(merged, order=ingest.MERGED_ORDER), ingest.MERGED_ORDER)


def missing_goals_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which title findings change if teams without a goals figure are left out instead of counted as conceding none."""
    rows = ingest.ingest_rows(payloads_table(spark, data_dir), leagues_table(spark, data_dir), missing_goals=None)
    return findings.missing_goals_impact(rows)


def clean_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise correlations of the metrics that clean standings already have, by display name."""
    return statistics.named_correlations(clean_rows(spark, data_dir))


def pearson_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of goals against and points over all rows."""
    return statistics.pearson_overall(_features(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise correlations of ten standings metrics."""
    return statistics.correlation_matrix(_features(spark, data_dir))


def ols_by_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league fit of points on goals against."""
    return statistics.ols_by_league(_features(spark, data_dir))


def ols_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fit of points on goals against over all leagues."""
    return statistics.ols_overall(_features(spark, data_dir))


def fitted_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted points along each fitted line."""
    return statistics.fitted_line(_features(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league box-plot figures of goals against."""
    return statistics.box_stats(_features(spark, data_dir))


def champion_rank_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of champions' defensive ranks."""
    return statistics.champion_rank_density(_summary(spark, data_dir))


# -- chart tables ---------------------------------------------------------------


def top4_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league means of the top four's defensive and scoring figures."""
    return charts.top4_profile(_features(spark, data_dir))


def normalise_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-four profile scaled to 0-1 across leagues, higher is better."""
    return charts.normalise_profile(charts.top4_profile(_features(spark, data_dir)))


def top4_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league, season label x positions 1-4 with goals against and team."""
    return charts.top4_grid(feature_rows(spark, data_dir, yearly=False))


def eligible_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league row counts and whether each analysis has enough rows."""
    feats = feature_rows(spark, data_dir, yearly=False)
    return charts.eligible_groups(feats, summary.hypothesis_summary(feats))


def champion_rank_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """League x season label grid of champions' defensive ranks."""
    return charts.champion_rank_pivot(_summary(spark, data_dir))


def order_by_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """The title summary in configured league order and season label order."""
    return charts.order_by_league(_summary(spark, data_dir), leagues_table(spark, data_dir))


def chart_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """All chart tables together, as (chart, row as JSON)."""
    columns = (*summary.SUMMARY_INPUTS, *DEFAULT.correlation_metrics, *(column for column, _ in charts.PROFILE_METRICS.values()))
    feats = _stored_features(spark, data_dir, columns)
    return charts.chart_datasets_long(
        charts.chart_datasets(feats, summary.hypothesis_summary(feats), leagues_table(spark, data_dir))
    )


# -- ingest -------------------------------------------------------------------


def request_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tracked league x request season with its payload key."""
    return payload_sources.request_grid(leagues_table(spark, data_dir), DEFAULT.request_seasons)


def payload_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed payload's key, file name and body season checked against its request."""
    return payload_sources.key_audit(payloads_table(spark, data_dir))


def payload_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed payload accepted or rejected, with the reason."""
    return payload_sources.triage(payloads_table(spark, data_dir))


def ingest_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat raw standings rows from the current accepted payloads of tracked leagues."""
    return ingest.require_rows(stored(ingested_rows(spark, data_dir), "standings_raw"))


def fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked league-seasons still lacking an accepted payload, and the budget check."""
    return ingest.fetch_plan(payloads_table(spark, data_dir), leagues_table(spark, data_dir))


def archive_accepted_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current accepted payload of each request, exactly as landed."""
    archive = stored(ingest.archive_rows(payloads_table(spark, data_dir)), "accepted_payloads")
    ingest.write_archive(archive, scratch_path(spark, "archive"))
    return archive


def rebuild_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the accepted payloads as JSON documents, then rebuild the raw standings from those files alone."""
    folder = scratch_path(spark, "archive")
    ingest.write_archive(ingest.archive_rows(payloads_table(spark, data_dir)), folder)
    rows = ingest.rebuild_rows(ingest.read_archive(spark, folder), leagues_table(spark, data_dir))
    return ingest.require_rows(stored(rows, "standings_raw"))


def _merged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.upsert_rows(raw_standings(spark, data_dir), payloads_table(spark, data_dir), leagues_table(spark, data_dir))


def team_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every name each team has been listed under in files and API answers, and which one is current."""
    return names.team_name_history(_merged_rows(spark, data_dir))


def payload_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field that landed API answers hold, with its JSON types and how often it is null or missing."""
    return payload_fields.field_inventory(payloads_table(spark, data_dir))


def upsert_raw_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """File rows merged with API rows, API league-seasons replacing file ones whole."""
    merged = ingest.upsert_raw_standings(
        raw_standings(spark, data_dir), payloads_table(spark, data_dir), leagues_table(spark, data_dir)
    )
    return stored(merged, "standings_raw_merged")


# -- top-four classifier --------------------------------------------------------


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complete-case row's stratified, unshuffled cross-validation fold."""
    rows = model.classifier_rows(_features(spark, data_dir))
    return model.stratified_folds(rows).select("row_id", F.col("is_top4").cast("bigint").alias("is_top4"), "fold")


def standardise_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fold, the training rows' mean and scale of each classifier feature."""
    rows = model.classifier_rows(_features(spark, data_dir))
    return model.fold_scalers(model.stratified_folds(rows))


def top4_classifier_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validated accuracy of the top-four logistic model."""
    return model.cross_validated_accuracy(_features(spark, data_dir))


def predict_top4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every API season's teams with their chance of a top-four finish, by a model of the historical standings alone."""
    fitted = model.fit_top4(_features(spark, data_dir))
    order = ("payload_id", "entry_index")
    rows = ingest.ingest_rows(payloads_table(spark, data_dir), leagues_table(spark, data_dir))
    teams = features.features_from_raw(rows.withColumn("row_id", F.xxhash64(*order)), order=order)
    return model.predict_top4(teams, fitted).select(
        *order, "league_key", "season", "team_id", "team_name", "is_top4", "probability", "predicted"
    )


def forecast_top4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's chance of a top-four finish next season, from its defence in its league's latest season."""
    return model.forecast_top4(_stored_features(spark, data_dir, model.forecast_inputs()))


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of always predicting the more common top-four class."""
    return model.majority_baseline(_features(spark, data_dir))


def league_slice(spark: SparkSession, data_dir: str, league_key: str | None = None, max_position: int | None = None) -> DataFrame:
    """Feature rows of one league, optionally down to a finishing position.

    Without a league key, the league with the most feature rows is taken,
    which is the one a reviewer most often looks at.
    """
    raw = raw_standings(spark, data_dir)
    if league_key is None:
        sizes = feature_rows(spark, data_dir, yearly=False).groupBy("league_key").count()
        top = sizes.orderBy(F.desc("count"), "league_key").first()
        league_key = top["league_key"] if top else ""
    # No figure looks beyond its league, so only that league's raw rows are cleaned and ranked.
    own = features.features_from_raw(raw.where(trim_space("league_key") == league_key.strip()))
    return summary.league_slice(own.select(*_feature_columns()), league_key, max_position)


# -- reports and stored pipelines ----------------------------------------------


def findings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three headline findings as (finding, league_key, metric, value) rows."""
    feats = _stored_features(spark, data_dir, summary.SUMMARY_INPUTS)
    return pipeline.findings_table(feats, summary.hypothesis_summary(feats))


def format_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Findings and cleaning counts rendered as text lines."""
    feats = _stored_features(spark, data_dir, summary.SUMMARY_INPUTS)
    summ = summary.hypothesis_summary(feats)
    return findings.format_findings(
        summ,
        statistics.spearman_by_league(feats),
        statistics.pearson_overall(feats),
        cleaning.quality_report(raw_standings(spark, data_dir)),
    )


def process_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, featurise and summarise the stored raw standings into a fresh output folder."""
    return pipeline.process_standings(spark, data_dir, scratch_path(spark, "processed"))


def process_csv_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, featurise and summarise over headed CSV tables, each stage reading the file of the one before."""
    return csv_tables.process(raw_standings(spark, data_dir), scratch_path(spark, "csv"))


def refresh_after_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge API rows into the raw standings and bring the derived tables up to date; returns the title summary.

    The tables are kept in a folder per data folder, where the next refresh goes on from them.
    """
    return refresh.refresh_after_upsert(spark, data_dir, job_path(spark, "refreshed", data_dir))["hypothesis_summary"]


def run_all_steps(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Plan, ingest, process and report, resumable at each stage."""
    return pipeline.run_all_steps(spark, data_dir, out_dir or job_path(spark, "run", data_dir))
