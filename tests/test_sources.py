import json
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from promolens.plans.model import open_model
from promolens.session import shared_folder, summary_frame
from promolens.sources.catalog import load_feeds
from promolens.sources.csv_files import HeaderError, read_csv, write_csv
from promolens.sources.csv_lines import parse_lines
from promolens.sources.feeds import FEED_COLUMNS, FeedFolder
from promolens.sources.store import TableStore
from promolens.warehouse.control_totals import feed_totals
from tests.support import InMemoryFeeds, assert_same_rows, merchant, collect_rows

# Synthetic values that are easily corrupted by a CSV round trip.
EDGE_CASE_TEXTS = [
    *(
        "a,b",
        'say "hi"',
        '"',
        '""',
        '"quoted"',
        "back\\slash\\",
        '\\"',
        "# no comment",
        "null",
        "\0",
        "\ufeffmark",
    ),
    *(
        "two\nlines",
        "two\r\nlines",
        "lone\rreturn",
        "\n",
        "\r",
        "  padded  ",
        " ",
        "\t",
        "Ñandú 🛒",
        "x" * 70000,
    ),
]
MERCHANT_COLUMNS = FEED_COLUMNS["raw_merchants"]
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def test_csv_round_trip_preserves_values_except_empty_strings(spark, tmp_path):
    rows = [(value, value, None, "", value) for value in EDGE_CASE_TEXTS] + [
        (None,) * 5
    ]
    write_csv(
        InMemoryFeeds(spark, raw_merchants=rows).read("raw_merchants"),
        str(tmp_path / "raw_merchants.csv"),
    )
    expected = [tuple(value or None for value in row) for row in rows]
    assert_same_rows(FeedFolder(spark, tmp_path).read("raw_merchants"), expected)


def test_mixed_headers_resolves_csv_columns_per_file(spark, tmp_path):
    reordered_csv = "\ufeffcity,memo,region,merchant_category,merchant_name,merchant_id\r\n5,x,4,3,2,1\r\n"
    (tmp_path / "a.csv").write_bytes(reordered_csv.encode())
    (tmp_path / "b c.csv").write_text(
        'merchant_id,merchant_name,merchant_category,region,"city"\na,"b\nb",c,d,e\n'
    )
    expected = [("1", "2", "3", "4", "5"), ("a", "b\nb", "c", "d", "e")]
    assert_same_rows(
        read_csv(spark, str(tmp_path), MERCHANT_COLUMNS, mixed_headers=True), expected
    )
    with pytest.raises(Exception, match="CSV header"):
        read_csv(spark, str(tmp_path), MERCHANT_COLUMNS).collect()


@pytest.mark.parametrize("ending", ["region", "region,City", "region,city,city"])
def test_rejects_csv_header_with_missing_or_duplicate_column(spark, tmp_path, ending):
    (tmp_path / "a.csv").write_text(
        f"merchant_id,merchant_name,merchant_category,{ending}\n"
    )
    with pytest.raises(HeaderError, match="city"):
        read_csv(spark, str(tmp_path), MERCHANT_COLUMNS)


@pytest.mark.parametrize("spans_lines", [True, False])
@pytest.mark.parametrize("header_end", ["\n", "\r\n"])
def test_line_endings_and_unescaped_quotes_parse_identically_in_both_modes(
    spark, tmp_path, spans_lines, header_end
):
    lines = f'1,purchase\r\n2,"a,""b"""\r\nshort{header_end * 2}5" disk,\r\n4,"lone\rreturn"\r\n7,long,er\r\n3,last'
    (tmp_path / "a.csv").write_bytes(f"\ufeffn,text{header_end}{lines}".encode())
    expected = [
        ("1", "purchase"),
        ("2", 'a,"b"'),
        ("3", "last"),
        ('5" disk', None),
        ("4", "lone\rreturn"),
    ]
    actual_df = read_csv(spark, str(tmp_path), ["n", "text"], spans_lines=spans_lines)
    assert_same_rows(actual_df, [*expected, ("short", None), ("7", "long")])


def test_lf_rows_after_crlf_header_are_never_merged(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"n,text\r\n1,a\n2,b\r\n")
    assert_same_rows(
        read_csv(spark, str(tmp_path), ["n"], spans_lines=False), [("1",), ("2",)]
    )
    with pytest.raises(Exception, match="but a row with LF"):
        read_csv(spark, str(tmp_path), ["n"]).collect()


def test_single_line_feed_is_splittable_and_rejects_multiline_rows(
    spark, settings, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": "2000"})
    header = ",".join(MERCHANT_COLUMNS)
    day_dirs = [tmp_path / "raw_merchants.csv" / f"d={day}" for day in (1, 2)]
    for day_dir in day_dirs:
        day_dir.mkdir(parents=True)
    (day_dirs[0] / "p.csv").write_text(
        header + "".join(f'\nM{n},"a, b",c,d,e' for n in range(1000))
    )
    (tmp_path / "feeds.toml").write_text("[raw_merchants]\nspans_lines = false\n")
    rows = collect_rows(
        FeedFolder(spark, tmp_path)
        .read("raw_merchants")
        .selectExpr("*", "spark_partition_id()")
    )
    assert_same_rows(
        [row[:2] for row in rows], [(f"M{n}", "a, b") for n in range(1000)]
    )
    assert len({row[-1] for row in rows}) > 5

    (day_dirs[1] / "p.csv").write_text(f'{header}\n5" disk,"x\ny",6" disk,d,e\n')
    with pytest.raises(
        Exception, match="d=2/p.csv is declared to have one row per line"
    ):
        FeedFolder(spark, tmp_path).read("raw_merchants").collect()
    (tmp_path / "feeds.toml").write_text("")
    all_rows = collect_rows(FeedFolder(spark, tmp_path).read("raw_merchants"))
    assert (
        len(all_rows) == 1001 and ('5" disk', "x\ny", '6" disk', "d", "e") in all_rows
    )


def test_rejects_parquet_feed_with_missing_column(spark, tmp_path):
    incomplete_df = InMemoryFeeds(spark).read("raw_transactions").drop("installments")
    incomplete_df.write.parquet(str(tmp_path / "raw_transactions.parquet"))
    with pytest.raises(HeaderError, match="installments"):
        FeedFolder(spark, tmp_path).read("raw_transactions")


def test_parse_lines_loads_valid_lines_and_flags_invalid_ones(spark):
    long_field = 'a""' * 20000
    # Synthetic files, some with deliberately malformed quoting.
    files = {
        "good": [
            '\ufeff"b",memo,a\r',
            '"x ""1"", y",, z \r',
            "",
            "\r",
            '"",m,',
            f'"{long_field}",,1\r\r',
        ],
        "broken": ["a,b", "1", "1,2,3", 'x"y,2', '"x"y,2', '"open,2', ' "x",2'],
        "twice": ["a,b,a", "1,2,3"],
        "cased": ["a,B", "1,2"],
        "unclosed": ['a,b,"c', "1,2,3"],
    }
    lines = [
        (name, line_no, text)
        for name, texts in files.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    df = summary_frame(
        spark,
        [*lines, ("headless", 2, "1,2")],
        "file_name string, line_no long, line_text string",
    )
    expected = [
        ("good", 2, "loaded", " z ", 'x "1", y'),
        ("good", 5, "loaded", None, None),
        ("good", 6, "loaded", "1\r", 'a"' * 20000),
        *[("broken", line_no, "malformed", None, None) for line_no in range(2, 8)],
        *[
            (name, 2, "bad_header", None, None)
            for name in ("twice", "cased", "unclosed", "headless")
        ],
    ]
    assert_same_rows(parse_lines(df, ["a", "b"]).drop("line_text"), expected)


def test_reloading_feeds_overwrites_catalog_tables(spark, tmp_path):
    feed_dir = tmp_path / "files"
    store = TableStore(spark, tmp_path / "raw tables")
    feed_dir.mkdir()
    for feed, columns in FEED_COLUMNS.items():
        (feed_dir / f"{feed}.csv").write_text(",".join(columns) + "\n")
    for rows in (
        [merchant("M0")],
        [merchant(" M1", merchant_name="Ñu"), merchant("M1", merchant_name="")],
    ):
        (feed_dir / "raw_merchants.csv").write_text(
            "\n".join(map(",".join, [FEED_COLUMNS["raw_merchants"], *rows]))
        )
        totals = collect_rows(
            feed_totals(load_feeds(FeedFolder(spark, feed_dir), store, "loaded_twice"))
        )
    assert len(totals) == 47
    assert ("raw_merchants", "merchant_name", 2, 2, 1, 2) in totals and (
        "raw_cards",
        "status",
        6,
        0,
        0,
        0,
    ) in totals
    assert_same_rows(
        open_model(spark, "catalog:loaded_twice").stg_merchants,
        open_model(spark, feed_dir).stg_merchants,
    )


def days_frame(spark, *rows):
    return summary_frame(spark, rows, "day date, value string")


def test_save_overwrites_table_without_affecting_existing_readers(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    original_df = store.save("t", days_frame(spark, (MONDAY, ""), (None, None)))
    store.save("t", days_frame(spark, (TUESDAY, "new")))
    assert_same_rows(original_df, [(MONDAY, ""), (None, None)])
    assert_same_rows(TableStore(spark, tmp_path).read("t"), [(TUESDAY, "new")])


def test_interrupted_release_commits_nothing(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.save("t", days_frame(spark, (MONDAY, "old")))
    with pytest.raises(InterruptedError), store.release() as release:
        release.replace("t", days_frame(spark, (MONDAY, "new")))
        release.append("u", days_frame(spark, (MONDAY, "new")))
        release.notes["done"] = True
        raise InterruptedError
    for reader in (store, TableStore(spark, tmp_path)):
        assert (
            collect_rows(reader.read("t")) == [(MONDAY, "old")]
            and "u" not in reader
            and not reader.notes
        )
    assert len(store.superseded_folders()) == 2


def test_replace_days_preserves_other_partitions(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.save(
        "t",
        days_frame(spark, (MONDAY, "a"), (TUESDAY, "b"), (None, "c"), (date.min, "d")),
        "day",
    )
    before = set(store.folders("t"))
    with store.release() as release:
        release.replace_days(
            "t", [TUESDAY, None, date.min], days_frame(spark, (TUESDAY, "B"))
        )
    assert_same_rows(store.read("t"), [(MONDAY, "a"), (TUESDAY, "B")])
    assert [folder[-10:] for folder in before & set(store.folders("t"))] == [
        "2024-01-01"
    ]
    assert set(store.superseded_folders()) == before - set(store.folders("t"))


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    df = TableStore(spark, tmp_path).save("t", days_frame(spark), "day")
    assert df.dtypes == [("day", "date"), ("value", "string")] and df.count() == 0


@pytest.mark.parametrize("number", [998, 999_998])
def test_finds_latest_release_across_sharded_directories(spark, tmp_path, number):
    releases_dir = tmp_path / "releases"
    (releases_dir / "r0002" / "000").mkdir(parents=True)
    (releases_dir / f"{number:010d}.json").write_text(
        json.dumps({"number": number, "notes": {"batch": 0}, "tables": {}})
    )
    for batch in range(3):
        store = TableStore(spark, tmp_path)
        assert store.notes == {"batch": batch}
        with store.release() as release:
            release.notes["batch"] = batch + 1
    assert TableStore(spark, tmp_path).notes == {"batch": 3}
    assert len({file.parent for file in releases_dir.glob("r*/*/*.json")}) == 2


def test_rejects_concurrent_writer(spark, tmp_path):
    first_writer = TableStore(spark, tmp_path)
    second_writer = TableStore(spark, tmp_path)
    first_writer.save("t", days_frame(spark))
    with pytest.raises(FileExistsError):
        second_writer.save("t", days_frame(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark):
    assert shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_csv_append_preserves_existing_files(spark, tmp_path):
    folder = tmp_path / "feed.csv"
    write_csv(spark.range(3), str(folder))
    existing_files = set(folder.glob("*.csv"))
    write_csv(spark.range(2, 4), str(folder), append=True)
    assert existing_files < set(folder.glob("*.csv"))
    assert_same_rows(read_csv(spark, str(folder), ["id"]), [(key,) for key in "01223"])


def test_large_partition_is_split_into_csv_files_for_parallel_reads(spark, tmp_path):
    folder = str(tmp_path / "feed.csv")
    write_csv(spark.range(600_000, numPartitions=1), folder)
    partition_counts_df = (
        read_csv(spark, folder, ["id"]).groupBy(F.spark_partition_id()).count()
    )
    assert_same_rows(
        partition_counts_df.select("count"), [(250_000,), (250_000,), (100_000,)]
    )
