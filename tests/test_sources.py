"""Tests for CSV and Parquet sources, the catalog and stored tables, using synthetic data."""

from __future__ import annotations

import gzip
from contextlib import closing
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from carbonstar import Catalog, Star, open_star
from carbonstar.sources.csv_folders import CsvFormat, write_csv
from carbonstar.sources.profile import star_profile
from carbonstar.sources.roots import DATA_ROOT_ENV_VAR
from carbonstar.sources.schemas import (
    FACT_COLUMNS,
    FACTS,
    MISSIONS,
    STAR_TABLES,
    SourceError,
    get_text_columns,
)
from carbonstar.sources.shards import ShardedTable
from carbonstar.sources.store import Table, get_latest_release_path, new_release
from tests.support import (
    assert_same_rows,
    make_dataframe,
    no_jobs,
    collect_rows,
    settings,
    stopped_at_commit,
)

HEADER = ";".join(FACT_COLUMNS)


def write_csv_file(
    root: Path, filename: str, *lines: str, line_end: str = "\n"
) -> None:
    table_dir = root / FACTS
    table_dir.mkdir(exist_ok=True)
    (table_dir / filename).write_bytes(
        "".join(line + line_end for line in lines).encode()
    )


def read_fact_rows(
    spark, root: Path, csv_format: CsvFormat = CsvFormat()
) -> list[tuple]:
    star = Star.at(spark, root, csv_format=csv_format)
    return sorted(collect_rows(star.table(FACTS).select(*FACT_COLUMNS)))


def test_csv_round_trip_preserves_text(spark, tmp_path):
    texts = [
        " padded ",
        " ",
        'say "hi"',
        '"',
        '""',
        "a;b",
        "back\\",
        '\\"',
        "#1",
        "é漢🙂",
        "null",
    ]
    texts += ["two\nlines", "cr\r\nlf", "lone\rcr", "\ttab", "x" * 100_000]
    rows = [(text, text, text, text) for text in texts] * 2 + [(None, None, None, None)]
    rows.append(tuple(get_text_columns(MISSIONS)))
    write_csv(
        make_dataframe(spark, MISSIONS, [*rows, ("", "", "", "")]),
        str(tmp_path / MISSIONS),
    )
    assert_same_rows(open_star(spark, tmp_path).table(MISSIONS), [*rows, (None,) * 4])


def test_csv_round_trip_preserves_star_profile(spark, awkward_root, tmp_path):
    star = open_star(spark, awkward_root)
    for table in STAR_TABLES:
        reordered_df = star.table(table).select(*reversed(get_text_columns(table)))
        write_csv(reordered_df.repartition(3), str(tmp_path / table))
    assert_same_rows(star_profile(spark, tmp_path), star_profile(spark, star))


def test_csv_columns_are_resolved_from_each_file_header(spark, tmp_path):
    write_csv_file(tmp_path, "a.csv", HEADER + ";note;NOTE;", "M1;mission;P1;D1;1;x;y;")
    reordered_header = '\N{BYTE ORDER MARK}KG_CO2E;a.b;"DATE_ID";ID_PERSONNEL;type_emission;ID_EMISSION'
    write_csv_file(
        tmp_path,
        "b [100% new].csv",
        reordered_header,
        '2;"x;y";D2;P2;mission;M2',
        line_end="\r\n",
    )
    write_csv_file(tmp_path, "only a header.csv", HEADER)
    write_csv_file(tmp_path, "empty.csv")
    assert read_fact_rows(spark, tmp_path) == [
        ("M1", "mission", "P1", "D1", "1"),
        ("M2", "mission", "P2", "D2", "2"),
    ]


def test_csv_format_supports_column_aliases_and_custom_escape(spark, tmp_path):
    write_csv_file(
        tmp_path,
        "a.csv",
        HEADER.replace("kg_co2e", "AMOUNT"),
        '"M\\"1";mission;P1;D1;1',
    )
    csv_format = CsvFormat({"Amount": "kg_co2e"}, escape="\\", multi_line=False)
    assert read_fact_rows(spark, tmp_path, csv_format) == [
        ('M"1', "mission", "P1", "D1", "1")
    ]


@pytest.mark.parametrize("escape", ['"', "\\"])
def test_large_csv_is_split_unless_it_has_multiline_values(spark, tmp_path, escape):
    def make_facts(text: str) -> list[tuple]:
        return [(f"M{i}", text, "P", "D", "1") for i in range(500)]

    def make_csv_lines(field: str) -> list[str]:
        return [HEADER, *map(";".join, make_facts(field))]

    csv_format = CsvFormat(escape=escape)
    write_csv_file(tmp_path, "quoted.csv", *make_csv_lines(f'"a;{escape}"b"'))
    write_csv_file(tmp_path, "stray.csv", *make_csv_lines('27" screen'))
    write_csv_file(
        tmp_path, "wrapped.csv", *make_csv_lines(f'"a{escape}"\n{escape}"b"')
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        facts_df = Star.at(spark, tmp_path, csv_format=csv_format).table(FACTS)
        partitions_df = facts_df.select(
            "type_emission", F.spark_partition_id()
        ).distinct()
        partition_counts = dict(
            collect_rows(partitions_df.groupBy("type_emission").count())
        )
        assert partition_counts.pop('a"\n"b') == 1
        assert len(partition_counts) == 2 and min(partition_counts.values()) > 3
        assert read_fact_rows(spark, tmp_path, csv_format) == sorted(
            make_facts('a;"b') + make_facts('27" screen') + make_facts('a"\n"b')
        )


def test_source_error_names_missing_table_or_column(spark, tmp_path):
    with pytest.raises(SourceError, match=f"table {FACTS} is missing"):
        read_fact_rows(spark, tmp_path)
    write_csv_file(tmp_path, "good.csv", HEADER)
    write_csv_file(tmp_path, "short.csv", HEADER.replace(";date_id", ""))
    with pytest.raises(
        SourceError, match="short.csv lacks the required column date_id"
    ):
        read_fact_rows(spark, tmp_path)


def test_csv_without_header_raises_source_error(spark, tmp_path):
    write_csv_file(tmp_path, "good.csv", HEADER)
    write_csv_file(tmp_path, "bare.csv", "M1;mission;P1;D1;1", HEADER)
    with pytest.raises(
        SourceError, match="bare.csv lacks the required column id_emission"
    ):
        read_fact_rows(spark, tmp_path)


def test_parquet_accepts_partition_columns_and_rejects_missing_columns(
    spark, small_root, tmp_path
):
    facts_df = open_star(spark, small_root).table(FACTS)
    facts_df.write.parquet(f"{tmp_path}/by day/{FACTS}.parquet", partitionBy="date_id")
    facts_df.drop("kg_co2e").write.parquet(f"{tmp_path}/short/{FACTS}.parquet")
    assert_same_rows(open_star(spark, tmp_path / "by day").table(FACTS), facts_df)
    with pytest.raises(SourceError, match="lacks the required column kg_co2e"):
        open_star(spark, tmp_path / "short").table(FACTS)


def test_data_root_defaults_to_environment_variable(
    spark, small_root, empty_root, monkeypatch
):
    monkeypatch.setenv(DATA_ROOT_ENV_VAR, small_root)
    assert open_star(spark).facts.count() == 20
    assert open_star(spark, empty_root).facts.count() == 0


def test_star_can_be_built_from_dataframes(spark):
    star = Star.of(
        {FACTS: make_dataframe(spark, FACTS, [("M1", "mission", "P1", "D1", "2.5")])}
    )
    assert star.trips.first().kg == 2.5
    with pytest.raises(SourceError, match=MISSIONS):
        star.table(MISSIONS)


def test_catalog_registers_five_cached_views_and_loads_once(spark, small_root):
    with closing(Catalog(spark, small_root)) as catalog:
        star = catalog.load()
        assert catalog.load() is star
        assert all(star.table(table).is_cached for table in STAR_TABLES)
        views = ("mission", "materiel", "personnel", "date")
        assert [spark.table(view).count() for view in views] == [10, 6, 7, 8]
        assert spark.sql("SELECT sum(kg) FROM emission_fact").first()[0] == 23_500
    assert not spark.catalog.tableExists("emission_fact")


def test_catalog_picks_up_new_files_only_on_forced_reload(spark, tmp_path):
    write_csv_file(tmp_path, "1.csv", HEADER, "M1;mission;P1;D1;1")
    with closing(Catalog(spark, tmp_path, tables=[FACTS])) as catalog:
        assert catalog.load().facts.count() == 1
        write_csv_file(tmp_path, "2.csv", HEADER, "M2;mission;P1;D1;1")
        spark.catalog.clearCache()
        assert catalog.load().facts.count() == 1
        assert (
            catalog.load(force=True).facts.count()
            == spark.table("emission_fact").count()
            == 2
        )

        write_csv_file(tmp_path, "3.csv", "not;a;fact;file")
        with pytest.raises(SourceError):
            catalog.load(force=True)
        assert spark.table("emission_fact").count() == 2


def test_same_session_writes_are_visible_only_after_forced_reload(spark, tmp_path):
    def append_fact() -> None:
        make_dataframe(spark, FACTS, [("M1",)]).write.mode("append").parquet(
            f"{tmp_path}/{FACTS}.parquet"
        )

    append_fact()
    with closing(Catalog(spark, tmp_path, tables=[FACTS])) as catalog:
        assert catalog.load().facts.count() == 1
        append_fact()
        assert catalog.load().facts.count() == 1
        assert catalog.load(force=True).facts.count() == 2


def test_interrupted_write_preserves_previous_table_version(spark, tmp_path):
    Table(spark, tmp_path).replace(spark.range(3), notes={"batch": 1})
    with stopped_at_commit():
        Table(spark, tmp_path).append(spark.range(5), notes={"batch": 2})
    table = Table(spark, tmp_path)
    assert (table.read().count(), table.notes) == (3, {"batch": 1})
    assert len(table.unused_folders()) == 1


def test_latest_release_path_tracks_each_new_release(spark, tmp_path):
    for _ in range(20):
        with new_release(spark, str(tmp_path)) as release_path:
            pass
        assert get_latest_release_path(spark, str(tmp_path)) == release_path


def test_table_can_be_overwritten_by_query_on_itself(spark, tmp_path):
    table = Table(spark, tmp_path).replace(spark.range(3))
    original_df = table.read()
    table.replace(original_df.union(original_df))
    assert (original_df.count(), table.read().count()) == (3, 6)


def test_partition_overwrite_replaces_or_clears_only_listed_partitions(spark, tmp_path):
    df = spark.createDataFrame(
        [("a=b/c", 1), (None, 2), ("007", 3)], "part string, n int"
    )
    table = Table(spark, tmp_path, partition_by="part").replace(df)
    assert collect_rows(table.read(["a=b/c"])) == [("a=b/c", 1)]
    table.replace(df.filter("part IS NULL").withColumn("n", F.lit(9)), [None, "a=b/c"])
    assert_same_rows(table.read(), [(None, 9), ("007", 3)])
    assert (table.added, collect_rows(table.read_added())) == ([None], [(None, 9)])
    assert table.read(["absent"]).dtypes == df.dtypes
    assert len(table.unused_folders()) == 2
    with pytest.raises(ValueError, match="outside the partitions"):
        table.replace(df, ["007"])


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_repeated_appends_are_compacted(spark, tmp_path, partition_by):
    table = Table(spark, tmp_path, partition_by)
    table.appends_per_merge = 3
    for batch_id in range(7):
        table.append(
            spark.sql(f"SELECT {batch_id} AS n, 'p' AS part"), notes={"batch": batch_id}
        )
    assert_same_rows(table.read(), [(batch_id, "p") for batch_id in range(7)])
    assert len(table.read().inputFiles()) == 3
    assert (collect_rows(table.read_added()), table.notes) == ([(6, "p")], {"batch": 6})


def test_append_rejects_write_conflict_and_schema_mismatch(spark, tmp_path):
    first_writer = Table(spark, tmp_path)
    second_writer = Table(spark, tmp_path)
    first_writer.append(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.append(spark.range(2))
    with pytest.raises(ValueError, match="do not fit"):
        first_writer.append(spark.range(1).selectExpr("string(id) AS id"))


def test_sharded_table_prunes_by_key_after_small_initial_write(spark, tmp_path):
    ShardedTable(spark, tmp_path, "id").append(spark.range(1))
    table = ShardedTable(spark, tmp_path, "id").append(spark.range(1, 600))
    pruned_df = table.read(table.touched_by(spark.range(42, 43)))
    assert collect_rows(pruned_df) == [(42,)]
    assert len(pruned_df.inputFiles()) <= 2 < len(table.read().inputFiles())
    assert collect_rows(table.read([])) == []


def test_explicit_csv_format_resolves_headers_without_spark_jobs(spark, tmp_path):
    header = HEADER.replace("kg_co2e", "AMOUNT")
    write_csv_file(
        tmp_path, "a [1].csv", "", f"\N{BYTE ORDER MARK}{header}", "M1;mission;P1;D1;1"
    )
    write_csv_file(tmp_path, "empty.csv")
    reordered_csv = f"{';'.join(reversed(header.split(';')))}\n2;D2;P2;mission;M2\n"
    (tmp_path / FACTS / "b.csv.gz").write_bytes(gzip.compress(reordered_csv.encode()))
    csv_format = CsvFormat({"amount": "kg_co2e"}, multi_line=False)
    with closing(
        Catalog(spark, tmp_path, tables=[FACTS], csv_format=csv_format)
    ) as catalog:
        with no_jobs(spark):
            star = catalog.load()
        assert_same_rows(star.facts.select("id_emission", "kg"), [("M1", 1), ("M2", 2)])
