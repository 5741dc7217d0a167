"""Compare the column functions with Python's parsers on synthetic, often malformed, inputs."""

import csv
import io
import json
import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import col, inline, spark_partition_id, substring_index

from pricelake.functions import values
from pricelake.functions.json_text import (
    unquote_json_value,
    extract_json_members,
    json_type,
)
from pricelake.operators.cleaning import cast_ticks
from pricelake.queries.tick_loads import read_unframed_ticks
from pricelake.schemas import TICK_COLUMNS
from pricelake.sources.daily_files import (
    SMALL_FILE_BYTES,
    parse_daily_files,
    read_daily_files,
)
from pricelake.sources.notifications import extract_object_paths, parse_s3_events
from pricelake.sources.records import decode_records
from pricelake.sources.tick_files import (
    parse_unframed_files,
    parse_ticks,
    parse_ticks_with_extras,
    parse_unframed_ticks,
    read_tick_lines,
    explode_tick_lines,
)
from tests import plain
from tests.support import at, to_multiset, write_file, run_sql

TICK_LINES = [
    '{"symbol": "A", "price": 412, "produced_at": "2025-01-02 09:30:00"}',
    '{"symbol":"","price":259.99999999999999999,"produced_at":"x"}\n',
    '{"price": -1.439e+02, "symbol": "a}{\\"b\\\\", "n": {"price": [1, {"x": "]"}]}}',
    ' {"symbol": null, "price": 1, "price": "2", "Price": 3, "produced_at": 20250102} ',
    '{"sym\\u0062ol": "\\u00e9\u2028株", "price"\t:\t0.10, "_unreadable": "yes"}',
    '{"symbol": "A", "price": 1, "price": null}',
    "{}",
]


def evaluate(spark, column_fn, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(col("text"))).collect())


def fuzz_samples(samples, alphabet, count=4000):
    """Return the samples plus random variants with up to three single-character edits."""
    rng, texts = random.Random(1), set(samples)
    for _ in range(count):
        text = rng.choice(samples)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        texts.add(text)
    return sorted(texts)


def test_prices_are_truncated_toward_zero(spark):
    samples = [
        *(
            "143.90",
            " +00143 ",
            "-7.9",
            ".5",
            "5.",
            "1.439e+02",
            "0e999",
            "1e-999",
            "NaN",
            "143d",
        ),
        *("259." + "9" * 45, "2." + "9" * 45 + "e2", "9" * 45 + "e-43", "0" * 60 + "7"),
        *("9223372036854775807.9", "-9223372036854775808.9", "9.223372036854775807e18"),
    ]
    texts = [None, *fuzz_samples(samples, "0189.eE+- \n\t,٣")]
    assert evaluate(spark, values.whole_price, texts) == {
        t: plain.price(t) for t in texts
    }


def test_extreme_exponents_do_not_raise(spark):
    exponent = "9" * 400
    expected = {f"1e{exponent}": None, f"1e-{exponent}": 0, f"0e{exponent}": 0}
    assert evaluate(spark, values.whole_price, expected) == expected


def test_parse_event_time_preserves_wall_clock_time(spark):
    samples = [
        *(
            "2024-02-29",
            " 2024-3-1 ",
            "2024-03-10 02:30:00",
            "2024-12-31T23:59:59.9999999Z",
        ),
        *(
            "2024-01-02 10:00:00+02:00",
            "0001-01-01",
            "0000-01-01",
            "2024-01-02Z",
            "2024",
            "now",
        ),
    ]
    texts = [None, *fuzz_samples(samples, "01269-:T Z+.\n")]
    actual = evaluate(
        spark, lambda text: values.parse_event_time(text).cast("string"), texts
    )
    assert {t: plain.time(actual[t]) for t in texts} == {
        t: plain.time(t) for t in texts
    }
    assert {t for t in texts if actual[t]} == {t for t in texts if plain.time(t)}


def test_custom_date_formats_require_exact_match(spark):
    formats = ["MM/dd/yyyy", "dd-MM-yyyy", "yyyyMMdd"]
    expected = dict.fromkeys(
        ["01/05/2024", " 05-01-2024 ", "20240105"], date(2024, 1, 5)
    )
    expected |= dict.fromkeys(
        ["1/5/2024", "02/30/2024", "20240105 10:00:00", "00000105", None]
    )
    assert (
        evaluate(
            spark, lambda text: values.parse_formatted_date(text, formats), expected
        )
        == expected
    )
    with pytest.raises(ValueError):
        values.parse_formatted_date(col("text"), ["dd MMM yyyy"])


def test_cast_ticks_accepts_custom_timestamp_formats(spark):
    timestamps = [
        "01/05/2024 09:30:00",
        "2024-01-05 09:30:00",
        "01/05/2024 24:00:00",
        "01/05/2024",
    ]
    raw_df = spark.createDataFrame(
        [("1", ts) for ts in timestamps], "price string, produced_at string"
    )
    typed_df = cast_ticks(raw_df, ["MM/dd/yyyy HH:mm:ss"])
    assert to_multiset(typed_df, "produced_at") == {
        (at("2024-01-05 09:30"),): 2,
        (None,): 2,
    }


def test_parse_ticks_requires_exactly_one_json_object_per_line(spark):
    invalid_lines = [
        "[{}]",
        "17",
        "null",
        "{'price': 1}",
        '{"price": NaN}',
        '{"price": 1,}',
        "{}{}",
    ]
    lines = fuzz_samples(TICK_LINES + invalid_lines, '{}[]":,\\ 0.e\t')
    parsed_df = parse_ticks(
        spark.createDataFrame([(line,) for line in lines], "line string")
    )
    expected = Counter(
        (line, value is not None, *plain.extract_tick_fields(value))
        for line, value in zip(lines, map(plain.one_object, lines))
    )
    assert to_multiset(parsed_df, "line", "well_formed", *TICK_COLUMNS) == expected


def test_concatenated_json_is_split_until_first_parse_error(spark):
    objects = [line.strip("\n") for line in TICK_LINES]
    lines = fuzz_samples(
        ["".join(objects), " ".join(objects[:3]), "{oops}{}"], '{}[]":,\\ ', 1500
    )
    files_df = spark.createDataFrame(enumerate(lines), "file_id int, file_text string")
    expected = Counter(
        (file_id, piece_no, value is not None, *plain.extract_tick_fields(value))
        for file_id, line in enumerate(lines)
        for piece_no, value in enumerate(plain.parse_concatenated_json(line), 1)
    )
    assert to_multiset(parse_unframed_files(files_df)) == expected


def test_read_unframed_ticks_recovers_all_records(spark, data_dir):
    expected = Counter()
    for file_id, text in run_sql(data_dir, "SELECT file_id, file_text FROM tick_files")[
        1
    ]:
        records = [
            record
            for line in text.split("\n")
            for record in plain.parse_concatenated_json(line)
        ]
        for n, value in enumerate(records, 1):
            symbol, price, timestamp = plain.extract_tick_fields(value)
            expected[
                file_id,
                n,
                value is None,
                symbol,
                plain.price(price),
                plain.time(timestamp),
            ] += 1
    assert to_multiset(read_unframed_ticks(spark, data_dir)) == expected


def test_large_file_is_parsed_across_partitions(spark):
    count = 30_000
    lines = (json.dumps({"price": n, "note": "x" * 40}) * 2 for n in range(count))
    rows = [(1, "\n \n".join(lines)), (2, '{"price": 7}')]
    files_df = spark.createDataFrame(rows, "file_id int, file_text string")
    assert (
        max(to_multiset(explode_tick_lines(files_df), spark_partition_id()).values())
        < count / 2
    )
    expected = Counter((1, n + 1, str(n // 2)) for n in range(2 * count)) + Counter(
        [(2, 1, "7")]
    )
    assert (
        to_multiset(parse_unframed_files(files_df), "file_id", "piece_no", "price")
        == expected
    )

    text = "company,date\n" + f"A,{'d' * 80}\n" * count
    closes_df = parse_daily_files(spark.createDataFrame([(text,)], "file_text string"))
    partition_sizes = to_multiset(
        closes_df.filter("company = 'A'"), spark_partition_id()
    )
    assert (
        partition_sizes.total() == count and max(partition_sizes.values()) < count / 2
    )


def test_long_concatenated_json_line_is_parsed_across_partitions(spark):
    count = 30_000
    objects = "".join(json.dumps({"price": n, "note": "x" * 60}) for n in range(count))
    lines_df = spark.createDataFrame(
        [(objects + '{"cut":}' + objects,), ("{}{}",)], "line string"
    )
    tick_counts = to_multiset(
        parse_unframed_ticks(lines_df), "well_formed", spark_partition_id()
    )
    assert tick_counts.total() == count + 3 and max(tick_counts.values()) < count / 2
    assert (
        sum(
            row_count
            for (well_formed, _), row_count in tick_counts.items()
            if not well_formed
        )
        == 1
    )


def test_long_values_are_not_truncated(spark):
    note = 'a "quoted", {braced} \\ text' * 40_000
    line = json.dumps(
        {"note": note, "list": [{"a": [1]}] * 40_000, "symbol": note, "price": 7.5}
    )
    ticks_df = parse_ticks(spark.createDataFrame([(line,)], "line string"))
    assert to_multiset(ticks_df, "symbol", "price") == {(note, "7.5"): 1}

    text = 'company,close_price\n"{}",7'.format(note.replace('"', '""'))
    assert to_multiset(
        parse_daily_files(spark.createDataFrame([(text,)], "file_text string"))
    ) == {(note, None, "7"): 1}


def test_json_members_preserve_raw_text_and_keep_last_duplicate_key(spark):
    line = r'{"a": 1, "A": 1.50e0, "o": {"k": [1,  "}"]}, "l": [ ], "s\n": "x\"\u00e9", "a": null}'
    df = spark.createDataFrame([(line,), ("{ }",)], "line string")
    members_df = df.select(inline(extract_json_members(col("line"))))
    assert set(
        to_multiset(
            members_df,
            "name",
            json_type(members_df.json),
            unquote_json_value(members_df.json),
        )
    ) == {
        ("a", "null", "null"),
        ("A", "number", "1.50e0"),
        ("o", "object", '{"k": [1,  "}"]}'),
        ("l", "array", "[ ]"),
        ("s\n", "string", 'x"é'),
    }


@pytest.mark.parametrize("small_file_bytes", [0, 10**6], ids=["split", "whole"])
def test_csv_columns_are_resolved_from_each_file_header(
    spark, tmp_path, small_file_bytes
):
    rng, expected = random.Random(2), Counter()
    for n in range(12):
        fields = [
            "A",
            " A ",
            "NA",
            "",
            'x,"y"',
            "株",
            "#1",
            "back\\slash",
            *["two\nlines"] * (n % 2),
        ]
        header = rng.sample(
            ["company", "date", "close_price", "Date"], rng.choice([3, 4])
        )
        rows = [[], header] + [
            rng.choices(fields, k=rng.choice([0, 2, 3, 5])) for _ in range(200)
        ]
        buffer = io.StringIO()
        quoting = csv.QUOTE_ALL if n % 2 else csv.QUOTE_MINIMAL
        csv.writer(
            buffer, lineterminator=["\n", "\r", "\r\n"][n % 3], quoting=quoting
        ).writerows(rows)
        write_file(tmp_path / f"5% [a] {{b}}+{n}.csv", buffer.getvalue())
        expected.update(plain.parse_csv_closes(buffer.getvalue()))
    write_file(tmp_path / "empty.csv", "")
    write_file(tmp_path / "marked.csv", "\ufeffcompany,date\nB,d\ncompany,date")
    expected.update([("B", "d", None), ("company", "date", None)])

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1500)
    rows = read_daily_files(session, [str(tmp_path)] * 2, small_file_bytes)
    assert to_multiset(rows, "company", "price_date", "close_price") == expected


def test_malformed_csv_is_consistent_across_whole_file_split_and_table_reads(
    spark, tmp_path
):
    sample = 'company,date,close_price\n"A" B,d,1\r\n"C" ,d,2\n   \n"x\r\n\n""y""",",",3\nD,"d",4\n'
    texts = fuzz_samples([sample * 3, sample.replace("\n", "\r") * 3], '""",\n\r ', 150)
    texts += ['company\n"A" B\n"C" \n \n', '\ufeff\n"com\npany",company\n1,2']
    for n, text in enumerate(texts):
        write_file(tmp_path / f"{n}", text)
    files_df = spark.createDataFrame(enumerate(texts), "name string, file_text string")
    expected = to_multiset(parse_daily_files(files_df))

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 100)
    session.conf.set("spark.sql.files.maxPartitionNum", 5)
    file_name = substring_index("file_path", "/", -1)
    for small_file_bytes in (0, 10**6):
        closes_df = read_daily_files(session, [str(tmp_path)], small_file_bytes)
        assert (
            to_multiset(closes_df, file_name, "company", "price_date", "close_price")
            == expected
        )


def test_unclosed_quote_in_large_file_does_not_drop_other_rows(spark, tmp_path):
    count, rng = 100_000, random.Random(3)
    lines = [f"C{n},2024-01-02,1,{rng.randbytes(85).hex()}" for n in range(count)]
    lines = [
        "company,date,close_price",
        '"STRAY,2024-01-02,1',
        *lines,
        '"Q, Inc",2024-01-02,1',
    ]
    path = write_file(tmp_path / "large.csv", "\n".join(lines))
    assert (tmp_path / "large.csv").stat().st_size > SMALL_FILE_BYTES
    valid_df = read_daily_files(spark, [path]).filter(
        "price_date = '2024-01-02' AND close_price = '1'"
    )
    partition_sizes = to_multiset(valid_df, spark_partition_id())
    assert partition_sizes.total() == count + 2 and len(partition_sizes) > 1


@pytest.mark.parametrize("depth", [16, 17, 65, 500, 3000])
def test_json_nesting_depth_is_unlimited(spark, depth):
    nested = '[1, "]", {"k\\"": ' * (depth // 2) + "[" * (depth % 2) + "0.10"
    nested += "]" * (depth % 2) + "}]" * (depth // 2)
    line = f'{{"symbol": "A", "deep": {nested}, "price": 7.50, "produced_at": "2025-01-02"}}'
    malformed = [
        line.replace("0.10", bad_value)
        for bad_value in ("0,", "[0}", "[0", "'a'", "\x05")
    ]
    lines_df = spark.createDataFrame(
        [(text,) for text in [line, *malformed]], "line string"
    )
    parsed_df = parse_ticks_with_extras(lines_df)
    assert to_multiset(parsed_df, "price", "extra_fields.deep") == {
        ("7.50", nested): 1,
        (None, None): 5,
    }
    decoded_df = decode_records(
        lines_df.select(col("line").cast("binary").alias("value"))
    )
    assert to_multiset(decoded_df, "price") == {(7,): 1, (None,): 5}

    text = f'{{"price": 1}}{line} {line}{{"price": 2}}{malformed[0]}{line}'
    ticks_df = parse_unframed_files(
        spark.createDataFrame([(1, text)], "file_id int, file_text string")
    )
    prices = ["1", "7.50", "7.50", "2", None]
    assert to_multiset(ticks_df, "piece_no", "price") == Counter(enumerate(prices, 1))


def test_fuzzed_nested_json_matches_reference_parser(spark):
    sample = (
        '{"a": ' + '[{"b": "]", "c": ' * 14 + "[]" + "}, 2]" * 14 + ', "price": 1.50}'
    )
    lines = fuzz_samples([sample], '{}[]":,\\ 0', 1500)
    parsed_df = parse_ticks(
        spark.createDataFrame([(line,) for line in lines], "line string")
    )
    expected = Counter((line, plain.one_object(line) is not None) for line in lines)
    assert to_multiset(parsed_df, "line", "well_formed") == expected


def test_leading_bom_is_stripped_from_file_and_table_inputs(spark, tmp_path):
    text = '\ufeff{"price": 1}\n\ufeff{"price": 2}'
    files_df = spark.createDataFrame([(1, text)], "file_id int, file_text string")
    staged_df = read_tick_lines(spark, [write_file(tmp_path / "ticks.json", text)])
    for ticks_df in (
        parse_ticks(staged_df),
        parse_ticks(explode_tick_lines(files_df)),
        parse_unframed_files(files_df),
    ):
        assert to_multiset(ticks_df, "price") == {("1",): 1, (None,): 1}


def test_parse_s3_events_requires_array_of_objects_and_skips_test_events(spark):
    record = {"s3": {"bucket": {"name": "b"}, "object": {"key": "k"}}}
    nested = json.loads("[" * 200 + "]" * 200)
    bodies = {
        "mixed": {
            "Records": [json.dumps(record), [record], record | {"more": nested}],
            "x": nested,
        },
        "text": {"Records": json.dumps([record])},
        **{
            f"test {n}": {"Event": "s3:TestEvent", "Records": n}
            for n in (5, "x", {}, [record])
        },
    }
    rows = [(name, json.dumps(body)) for name, body in bodies.items()]
    events_df = parse_s3_events(spark.createDataFrame(rows, "name string, body string"))
    assert to_multiset(events_df, "name", "record_no", "object_key") == Counter(
        [("mixed", 1, None), ("mixed", 2, None), ("mixed", 3, "k"), ("text", 1, None)]
    )


def test_object_keys_are_url_decoded_once(spark):
    decoded = {"a+b%3D%2B": "a b=+", "%C3%BC%2520": "ü%20", "%FF": "\ufffd"}
    decoded |= dict.fromkeys(["5%", "%4", "%+1", "%zz"])
    records = [
        {"s3": {"bucket": {"name": "b"}, "object": {"key": key}}} for key in decoded
    ]
    df = spark.createDataFrame([(json.dumps({"Records": records}),)], "body string")
    assert to_multiset(extract_object_paths(df, [])) == Counter(
        (n, f"s3://b/{key}", text and f"s3://b/{text}")
        for n, (key, text) in enumerate(decoded.items(), 1)
    )
