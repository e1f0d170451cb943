"""Jobs over a folder of tables.

Each function takes a SparkSession and a folder holding the Parquet tables
(``season_results``, ``divisions``, ``feed_timed``, ``feed_untimed``), reads
what it needs and returns the job's result as a lazy DataFrame.  Scans are
column-pruned by Catalyst, so a job reads only the fields it uses.
"""

from pyspark.sql import DataFrame, SparkSession

from touchline.plans import divisions as divs
from touchline.plans import approx, backtest, export, features, feeds, graphs, history, matchdays, models, odds, persist, quality, replay, reports
from touchline.plans import strength, teams, unify
from touchline.operators.lineage import scratch_dir
from touchline.sources.season import read_table, season_ingest


def season(spark: SparkSession, folder: str) -> DataFrame:
    """The raw season file: every field as text."""
    return read_table(spark, folder, "season_results")


def typed_season(spark: SparkSession, folder: str) -> DataFrame:
    """The typed match table over the season file."""
    return season_ingest(season(spark, folder))


def divisions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "divisions")


def season_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """The typed match table, written under the checkpoint folder."""
    path = scratch_dir(spark, "typed-season")
    persist.write_typed_season(season(spark, folder), path)
    return spark.read.parquet(path)


def team_list(spark, folder):
    return reports.team_list(typed_season(spark, folder))


def team_count(spark, folder):
    return reports.team_count(typed_season(spark, folder))


def draw_matches(spark, folder):
    return reports.draw_matches(typed_season(spark, folder))


def draw_count(spark, folder):
    return reports.draw_count(typed_season(spark, folder))


def home_goals_by_team(spark, folder):
    return reports.home_goals_by_team(typed_season(spark, folder))


def home_goals_total(spark, folder):
    return reports.home_goals_total(typed_season(spark, folder))


def high_scoring_matches(spark, folder):
    return reports.high_scoring_matches(typed_season(spark, folder))


def high_scoring_count(spark, folder):
    return reports.high_scoring_count(typed_season(spark, folder))


def team_home_high_scoring(spark, folder):
    return reports.team_home_high_scoring(typed_season(spark, folder))


def team_home_high_scoring_count(spark, folder):
    return reports.team_home_high_scoring_count(typed_season(spark, folder))


def team_losses(spark, folder):
    return reports.team_losses(typed_season(spark, folder))


def team_matches_won_by_visitor(spark, folder):
    return reports.team_matches_won_by_visitor(typed_season(spark, folder))


def result_counts_by_team(spark, folder):
    return reports.result_counts_by_team(typed_season(spark, folder))


def result_pivot(spark, folder):
    return reports.result_pivot(typed_season(spark, folder))


def result_pivot_sparse(spark, folder):
    return reports.result_pivot_sparse(typed_season(spark, folder))


def result_pivot_dynamic(spark, folder):
    return reports.result_pivot_dynamic(typed_season(spark, folder))


def goal_bands(spark, folder):
    return reports.goal_bands(typed_season(spark, folder))


def goal_band_counts(spark, folder):
    return reports.goal_band_counts(typed_season(spark, folder))


def preview_rows(spark, folder):
    return reports.preview_rows(typed_season(spark, folder))


def team_record(spark, folder):
    return teams.team_record(typed_season(spark, folder))


def league_table(spark, folder):
    return teams.league_table(typed_season(spark, folder))


def head_to_head(spark, folder):
    return teams.head_to_head(typed_season(spark, folder))


def clean_sheets_by_team(spark, folder):
    return teams.clean_sheets_by_team(typed_season(spark, folder))


def over_2_5_by_team(spark, folder):
    return teams.over_2_5_by_team(typed_season(spark, folder))


def shot_conversion_by_team(spark, folder):
    return teams.shot_conversion_by_team(typed_season(spark, folder))


def team_discipline(spark, folder):
    return teams.team_discipline(typed_season(spark, folder))


def top_scoring_teams(spark, folder):
    return teams.top_scoring_teams(typed_season(spark, folder))


def team_list_all_sides(spark, folder):
    return teams.team_list_all_sides(typed_season(spark, folder))


def team_losses_all(spark, folder):
    return teams.team_losses_all(typed_season(spark, folder))


def longest_unbeaten_run(spark, folder):
    return teams.longest_unbeaten_run(typed_season(spark, folder))


def team_form_last5(spark, folder):
    return teams.team_form_last5(typed_season(spark, folder))


def goals_by_division_season(spark, folder):
    return divs.goals_by_division_season(typed_season(spark, folder))


def home_advantage_by_season(spark, folder):
    return divs.home_advantage_by_season(typed_season(spark, folder))


def both_teams_scored_by_division(spark, folder):
    return divs.both_teams_scored_by_division(typed_season(spark, folder))


def result_shares_by_division(spark, folder):
    return divs.result_shares_by_division(typed_season(spark, folder))


def halftime_fulltime_matrix(spark, folder):
    return divs.halftime_fulltime_matrix(typed_season(spark, folder))


def comebacks(spark, folder):
    return divs.comebacks(typed_season(spark, folder))


def scoreline_frequency(spark, folder):
    return divs.scoreline_frequency(typed_season(spark, folder))


def biggest_wins(spark, folder):
    return divs.biggest_wins(typed_season(spark, folder))


def goals_by_country(spark, folder):
    return divs.goals_by_country(typed_season(spark, folder), divisions(spark, folder))


def unknown_division_rows(spark, folder):
    """Rows with an unlisted division, read from the quarantine table."""
    root = scratch_dir(spark, "division-check")
    persist.write_division_check(season(spark, folder), divisions(spark, folder), f"{root}/clean", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine").select("Div", "Date", "HomeTeam", "AwayTeam")


def referee_discipline(spark, folder):
    return divs.referee_discipline(season(spark, folder))


def column_quality_profile(spark, folder):
    return quality.column_quality_profile(season(spark, folder), divisions(spark, folder))


def result_audit(spark, folder):
    """Rows with problems, read from the quarantine table."""
    root = scratch_dir(spark, "result-audit")
    persist.write_result_audit(season(spark, folder), f"{root}/clean", f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine").select(*quality.AUDIT_COLUMNS, "problems")


def duplicate_lines(spark, folder):
    return quality.duplicate_lines(season(spark, folder))


def season_dedup(spark, folder):
    """The de-duplicated match table, written under the checkpoint folder."""
    path = scratch_dir(spark, "season-dedup")
    persist.write_season_dedup(season(spark, folder), path)
    return spark.read.parquet(path)


def conflicting_match_reports(spark, folder):
    return quality.conflicting_match_reports(typed_season(spark, folder))


def bookmaker_margin(spark, folder):
    return odds.bookmaker_margin(typed_season(spark, folder))


def favourite_win_rate(spark, folder):
    return odds.favourite_win_rate(typed_season(spark, folder))


def odds_calibration(spark, folder):
    return odds.odds_calibration(typed_season(spark, folder))


def approx_distinct_teams(spark, folder):
    return approx.approx_distinct_teams(season(spark, folder))


def approx_goal_quantiles(spark, folder):
    return approx.approx_goal_quantiles(typed_season(spark, folder))


def approx_top_scorelines(spark, folder):
    return approx.approx_top_scorelines(typed_season(spark, folder))


def match_sample(spark, folder):
    return approx.match_sample(season(spark, folder))


def feed_timed(spark, folder):
    return read_table(spark, folder, "feed_timed")


def feed_untimed(spark, folder):
    return read_table(spark, folder, "feed_untimed")


def shifted_layout_quarantine(spark, folder):
    """Files bound to the wrong layout, read from the quarantine tables."""
    root = scratch_dir(spark, "feed-layout")
    timed, untimed = f"{root}/timed", f"{root}/untimed"
    persist.write_feed_layout_check(feed_timed(spark, folder), f"{timed}/clean", f"{timed}/quarantine")
    persist.write_feed_layout_check(feed_untimed(spark, folder), f"{untimed}/clean", f"{untimed}/quarantine")
    return feeds.shifted_layout_quarantine(
        spark.read.parquet(f"{timed}/quarantine"), spark.read.parquet(f"{untimed}/quarantine")
    )


def feed_season_reconcile(spark, folder):
    return feeds.feed_season_reconcile(
        feed_timed(spark, folder), feed_untimed(spark, folder), season(spark, folder)
    )


def match_upsert(spark, folder):
    """The season file with the feeds merged in, as a match table under the
    checkpoint folder."""
    path = scratch_dir(spark, "match-table")
    rows = feeds.feed_score_rows(feed_timed(spark, folder), feed_untimed(spark, folder))
    persist.merge_into_match_table(spark, path, season(spark, folder), rows)
    return persist.read_match_table(spark, path)


def team_components(spark, folder):
    return graphs.team_components(spark, season(spark, folder))


def team_rank_pagerank(spark, folder):
    return graphs.team_rank_pagerank(spark, typed_season(spark, folder))


def outcome_prediction(spark, folder):
    """Outcome probabilities; the fitted model is saved under the checkpoint folder."""
    return models.outcome_prediction(typed_season(spark, folder), model_path=scratch_dir(spark, "outcome-model"))


def total_goals_prediction(spark, folder):
    return models.total_goals_prediction(typed_season(spark, folder))


def poisson_team_strength(spark, folder):
    return strength.poisson_team_strength(typed_season(spark, folder))


def season_report_menu(spark, folder):
    """All eight season reports written under the checkpoint folder; returns the manifest."""
    return reports.run_season_reports(typed_season(spark, folder), scratch_dir(spark, "season-reports"))


def home_away_split(spark, folder):
    return teams.home_away_split(typed_season(spark, folder))


def referee_home_win_share(spark, folder):
    return divs.referee_home_win_share(typed_season(spark, folder))


def season_champions(spark, folder):
    return teams.season_champions(typed_season(spark, folder))


def team_strength_by_season(spark, folder):
    return strength.team_strength_by_season(typed_season(spark, folder))


def season_replay(spark, folder):
    return replay.season_replay(typed_season(spark, folder))


def prematch_features(spark, folder):
    return features.prematch_features(typed_season(spark, folder))


def value_bet_backtest(spark, folder):
    return odds.value_bet_backtest(typed_season(spark, folder))


def feed_layout_repair(spark, folder):
    return feeds.feed_layout_repair(feed_timed(spark, folder), feed_untimed(spark, folder))


def team_name_unification(spark, folder):
    """The spellings and what they became; the tables with canonical names are
    written under the checkpoint folder."""
    return unify.write_unified_names(
        season(spark, folder), feed_timed(spark, folder), feed_untimed(spark, folder), scratch_dir(spark, "unified-names")
    )


def trusted_match_history(spark, folder):
    """The trusted match table, written with its quarantine under the checkpoint folder."""
    return unify.write_trusted_history(
        season(spark, folder), feed_timed(spark, folder), feed_untimed(spark, folder), divisions(spark, folder),
        scratch_dir(spark, "trusted-history"),
    )


def match_score_history(spark, folder):
    """The versions of every match's score, as a history table under the checkpoint folder."""
    path = scratch_dir(spark, "score-history")
    history.match_score_history(feed_timed(spark, folder), feed_untimed(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def postponed_match_followup(spark, folder):
    return history.postponed_match_followup(season(spark, folder))


def standings_by_matchday(spark, folder):
    return matchdays.standings_by_matchday(typed_season(spark, folder))


def prediction_backtest(spark, folder):
    return backtest.prediction_backtest(typed_season(spark, folder))


def season_files_export(spark, folder):
    """The exported rows, read back from the season files under the checkpoint folder."""
    path = scratch_dir(spark, "season-files")
    export.write_season_files(season(spark, folder), path)
    return export.read_season_files(spark, path)
