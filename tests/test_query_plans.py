"""Tests for physical plan properties that determine whether a query scales."""

import re

import pytest
from tests.support.tables import TABLES, make_edge_case_catalogue, write_rows
from tunesift.cli import discover_commands
from tunesift.jobs.audit import build_audit_checks
from tunesift.plans.quality import recount_lyrics
from tunesift.session import get_task_slots
from tunesift.sources.tables import read_artists, read_tracks
from tunesift.storage import stage


@pytest.fixture(scope="module")
def split_dir(spark, tmp_path_factory):
    """Write the edge-case catalogue with more files per table than there are cores."""
    folder = tmp_path_factory.mktemp("split")
    n_files = get_task_slots(spark) + 1
    for table, rows in make_edge_case_catalogue().items():
        for part in range(n_files):
            path = folder / f"{table}.parquet/{part}.parquet"
            write_rows(path, TABLES[table], rows[part::n_files])
    return str(folder)


@pytest.fixture
def plan_of(settings, capsys):
    """Return a function that captures a DataFrame's physical plan, with one split per file."""
    settings({"spark.sql.files.maxPartitionBytes": "1m"})

    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def _columns_read(plan):
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("lyrics_counts", "row_id lyrics"),
        ("parse_full_titles", "row_id full_title"),
        ("range_violations", "row_id id title name_artist stats_pageviews year month"),
        ("encode_category_codes", "row_id language explicit album"),
        ("top_tracks_by_pageviews", "row_id title name_artist stats_pageviews"),
    ],
)
def test_row_level_queries_prune_columns_and_avoid_shuffles(
    spark, split_dir, plan_of, name, columns
):
    plan = plan_of(discover_commands()[name](spark, split_dir))
    assert _columns_read(plan) == set(columns.split())
    assert " Exchange" not in plan


def test_audit_checks_do_not_scan_lyrics_after_recount(spark, split_dir, plan_of):
    tracks = read_tracks(spark, split_dir)
    artists = read_artists(spark, split_dir)
    for checks in build_audit_checks(
        tracks, stage(recount_lyrics(tracks)), artists
    ).values():
        scanned_columns = _columns_read(plan_of(checks.offenders))
        assert scanned_columns and "lyrics" not in scanned_columns


def test_feature_vectors_use_jvm_only_projection(spark, split_dir, plan_of):
    plan = plan_of(discover_commands()["track_feature_vectors"](spark, split_dir))
    assert len(_columns_read(plan)) == 24 and not re.search(
        "Exchange|Python|Arrow", plan
    )
