"""Data quality audit of the raw catalogue: violations per check and a summary report."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from tunesift import catalogue
from tunesift.functions.casts import parse_date
from tunesift.operators.cells import union_all
from tunesift.operators.distributions import value_counts
from tunesift.operators.profiling import date_summary
from tunesift.operators.validation import find_mismatches, missing_cells
from tunesift.plans import credits, identity, profile, quality
from tunesift.session import run_concurrently, create_small_dataframe
from tunesift.sources import schemas
from tunesift.sources.outputs import Version, get_output_folder
from tunesift.sources.tables import read_artists, read_tracks
from tunesift.storage import Workspace

ARTIST_KEYS = ["id_artist", "name_artist"]


@dataclass(frozen=True)
class CheckGroup:
    """A group of data quality checks, each named 'family:subject'.

    ``offenders`` holds the violations, and the ``subject`` expression assigns each one to a check.
    """

    family: str
    subjects: Collection[str]
    subject: Column
    offenders: DataFrame

    @classmethod
    def single(cls, family: str, subject: str, violations: DataFrame) -> CheckGroup:
        """Create a group that assigns all violations to a single check."""
        return cls(family, [subject], lit(subject), violations)

    def check_name(self) -> Column:
        """Return the name of the check that each violation belongs to."""
        return concat(lit(f"{self.family}:"), self.subject)


def _filter_failures(check_results: DataFrame) -> DataFrame:
    return check_results.filter(~col("passes")).drop("passes")


def _find_missing_values(tracks: DataFrame, lyric_counts: DataFrame) -> DataFrame:
    other_columns = [name for name in schemas.TRACK_SOURCE if name != "lyrics"]
    missing_lyrics = lyric_counts.filter("NOT has_lyrics").selectExpr(
        "row_id", "'lyrics' AS column_name"
    )
    return missing_cells(tracks, "row_id", other_columns).unionByName(missing_lyrics)


def build_audit_checks(
    tracks: DataFrame, lyric_counts: DataFrame, artists: DataFrame
) -> dict[str, CheckGroup]:
    """Build all check groups, keyed by the output table for their violations.

    Lyrics make up most of the catalogue's size, so no check scans them. The checks use
    ``lyric_counts``, the result of ``recount_lyrics``, instead.
    """
    column = col("column_name")
    audited_columns = [
        *catalogue.AUDITED_TEXT_COLUMNS,
        *catalogue.AUDITED_INTEGER_COLUMNS,
        *catalogue.AUDITED_FLOAT_COLUMNS,
    ]
    missing = _find_missing_values(tracks, lyric_counts)
    duplicate_ids = identity.classify_ids(identity.count_songs(tracks))
    conflicts = identity.find_artist_conflicts(tracks).drop("counterparts")
    title_checks = credits.title_checks()
    count_mismatches = quality.find_count_mismatches(lyric_counts)
    undated_artists = artists.filter(parse_date(col("active_start")).isNull())
    return {
        "missing_cells": CheckGroup("null", schemas.TRACK_SOURCE, column, missing),
        "type_violations": CheckGroup(
            "type", audited_columns, column, quality.find_mistyped(tracks)
        ),
        "range_violations": CheckGroup(
            "range", catalogue.VALID_RANGES, column, quality.find_out_of_range(tracks)
        ),
        "duplicate_ids": CheckGroup(
            "duplicate", ["identical", "different", "mixed"], col("kind"), duplicate_ids
        ),
        "artist_conflicts": CheckGroup(
            "conflict", ["id_artist", "name_artist"], col("key_column"), conflicts
        ),
        "title_mismatches": CheckGroup(
            "mismatch",
            title_checks,
            col("check_name"),
            find_mismatches(tracks, "row_id", title_checks),
        ),
        "featured_mismatches": CheckGroup.single(
            "mismatch",
            "featured",
            _filter_failures(credits.compare_featured_artists(tracks)),
        ),
        "ratio_mismatches": CheckGroup.single(
            "mismatch",
            "ratio",
            _filter_failures(quality.check_tokens_per_sentence(tracks)),
        ),
        "count_mismatches": CheckGroup(
            "stored", quality.RECOUNTED_COLUMNS, col("recount"), count_mismatches
        ),
        "undated_artists": CheckGroup.single(
            "artists",
            "active_start",
            undated_artists.select("id_author", "active_start"),
        ),
    }


def _write_findings(run: Version, tracks: DataFrame, artists: DataFrame) -> DataFrame:
    """Write the violations, then build the report from the written tables so the counts match."""
    with Workspace(run.spark) as workspace:
        checks = build_audit_checks(
            tracks, workspace.stage(quality.recount_lyrics(tracks)), artists
        )
        written_tables = run.write_all(
            {table: group.offenders for table, group in checks.items()}
        )
    violations = union_all(
        written_tables[table].select(group.check_name().alias("check_name"))
        for table, group in checks.items()
    )
    names = [
        (f"{group.family}:{name}",)
        for group in checks.values()
        for name in group.subjects
    ]
    report = create_small_dataframe(run.spark, names, "check_name string").join(
        value_counts(violations, ["check_name"], "findings"), "check_name", "left"
    )
    return run.write("report", report.fillna(0).repartition(1))


def tracks_audit_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit the raw catalogue and return the number of findings of each check.

    Publishes ``report``, the violation tables, four distributions and the artists' date ranges.
    ``artist_names`` contains the (id, name) pairs underlying ``artist_conflicts``.
    """
    tracks = read_tracks(spark, data_dir)
    artists = read_artists(spark, data_dir)
    with get_output_folder(spark, output_dir, "tracks_audit_job").replace() as run:
        run_concurrently(
            spark,
            lambda: _write_findings(run, tracks, artists),
            lambda: run.write(
                "artist_names", value_counts(tracks, ARTIST_KEYS, "n_tracks")
            ),
            lambda: run.write("languages", profile.count_languages(tracks)),
            lambda: run.write("albums", profile.largest_albums(tracks)),
            lambda: run.write("pageviews", profile.bin_pageviews(tracks)),
            lambda: run.write("years", profile.count_years(tracks)),
            lambda: run.write(
                "artist_dates", date_summary(artists, catalogue.ARTIST_DATE_COLUMNS)
            ),
        )
    return run.read("report")
