from decimal import Decimal

from pyspark.sql import functions as F

from strata.functions import conversions as conv
from strata.functions.json_values import canonical_json, field, is_falsy, json_type, keep_last_of_repeated_keys, parse_json_strict
from strata.functions.timestamps import canonical_sale_text, date_key, parse_sale_time, utc_date, written_date


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_strict_json_types(spark):
    texts = ['{"a":1}', " [1] ", '"x"', "42", "true", "null", "", "  ", '{"a":1', "{'a':1}",
             '{"a":1} x', '{"a":1}{"b":2}', "1 2", "NaN", "-1.5e3"]
    got = _one_col(spark, texts, lambda c: F.coalesce(json_type(parse_json_strict(c)), F.lit("invalid")))
    assert got == ["object", "array", "string", "number", "boolean", "null", "invalid", "invalid",
                   "invalid", "invalid", "invalid", "invalid", "invalid", "invalid", "number"]


def test_canonical_json_sorts_keys_and_keeps_bad_text(spark):
    texts = ['{"b": 1, "a": {"d": 2, "c": 3}}', "not json"]
    got = _one_col(spark, texts, lambda c: canonical_json(c))
    assert got == ['{"a":{"c":3,"d":2},"b":1}', "not json"]


def test_long_integers_keep_their_digits_and_repeated_keys_their_last_value(spark):
    keep_last_of_repeated_keys(spark)
    wide = "7" * 45
    texts = [f'{{"b": -{wide}, "a": [ {wide} ,1.5, -2]}}', f'{{"s": "\\": {wide}, "}}', wide, f"{wide} x",
             '{"k": 1, "o": {"x": 1, "x": [2]}, "k": "last"}', '{"s": "' + '\\u00e9 ' * 30000 + f'", "z": {wide}}}']
    assert _one_col(spark, texts, canonical_json) == [
        f'{{"a":[{wide},1.5,-2],"b":-{wide}}}', f'{{"s":"\\": {wide}, "}}', wide, f"{wide} x",
        '{"k":"last","o":{"x":[2]}}', '{"s":"' + "é " * 30000 + f'","z":{wide}}}']


def test_falsy_values(spark):
    doc = '{"n":null,"e":"","z":0,"zf":0.0,"f":false,"a":[],"o":{},"s":"0","sp":" ","t":true,"x":1}'
    df = spark.createDataFrame([(doc,)], "s string").select(parse_json_strict(F.col("s")).alias("v"))
    keys = ["n", "e", "z", "zf", "f", "a", "o", "s", "sp", "t", "x", "absent"]
    row = df.select(*[is_falsy(field(F.col("v"), f"$.{k}")).alias(k) for k in keys]).first()
    assert [row[k] for k in keys] == [True, True, True, True, True, True, True, False, False, False, False, True]


def test_integer_and_decimal_conversions(spark):
    doc = '{"q1":2.9,"q2":"2","q3":true,"q4":"2.9","q5":null,"q6":-0.5,"q7":1e10,"p1":"1.005","p2":true,"p3":"abc","p4":"NaN","p5":-0.001}'
    df = spark.createDataFrame([(doc,)], "s string").select(parse_json_strict(F.col("s")).alias("v"))
    ints = {}
    for k in ["q1", "q2", "q3", "q4", "q5", "q6", "q7"]:
        value = field(F.col("v"), f"$.{k}")
        ints[k] = df.select(conv.to_integer(value, json_type(value))).first()[0]
    assert ints == {"q1": 2, "q2": 2, "q3": 1, "q4": None, "q5": None, "q6": 0, "q7": None}
    money = {}
    for k in ["p1", "p2", "p3", "p4", "p5"]:
        value = field(F.col("v"), f"$.{k}")
        money[k] = df.select(conv.to_cents(conv.to_wide_decimal(value, json_type(value)))).first()[0]
    assert money == {"p1": Decimal("1.01"), "p2": None, "p3": None, "p4": None, "p5": Decimal("0.00")}


def test_sale_time_forms(spark):
    cases = {
        "2026-03-20T09:15:00Z": ("2026-03-20 09:15:00", 20260320, 20260320),
        "2026-03-20 09:15:00": ("2026-03-20 09:15:00", 20260320, 20260320),
        "2026-03-20": ("2026-03-20 00:00:00", 20260320, 20260320),
        "20260320": ("2026-03-20 00:00:00", 20260320, 20260320),
        "2026-03-20T23:30:00-05:00": ("2026-03-21 04:30:00", 20260321, 20260320),
        "2026-03-20T09:15:00.250+07:00": ("2026-03-20 02:15:00.250000", 20260320, 20260320),
        "2026": (None, None, None),
        "09:15:00": (None, None, None),
        "2026-02-30": (None, None, None),
        "2026-3-2": (None, None, None),
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    ts = parse_sale_time(F.col("s"))
    out = df.select(
        "s", F.date_format(ts, "yyyy-MM-dd HH:mm:ss").alias("ts"),
        F.date_format(ts, "SSSSSS").alias("frac"),
        date_key(utc_date(ts)).alias("utc"), date_key(written_date(canonical_sale_text(F.col("s")))).alias("local"),
    ).collect()
    for row in out:
        expected = cases[row["s"]]
        shown = row["ts"] if row["ts"] is None or row["frac"] == "000000" else f"{row['ts']}.{row['frac']}"
        assert (shown, row["utc"], row["local"]) == expected, row["s"]


def test_strip_and_title_case(spark):
    got = _one_col(spark, ["　 ORD-1 \t", " o'neil mary-jane ", "abc1def"],
                   lambda c: conv.strip_unicode(c))
    assert got == ["ORD-1", "o'neil mary-jane", "abc1def"]
    titled = _one_col(spark, [" o'neil mary-jane ", "ÉLODIE dupont"],
                      lambda c: conv.title_case(conv.strip_unicode(c)))
    assert titled == ["O'Neil Mary-Jane", "Élodie Dupont"]


def test_each_text_is_parsed_once(spark):
    from strata.operators.bronze import bronze_ingest
    from strata.operators.direct import repair_orders
    from strata.operators.silver import classify_orders
    from strata.sources.landing import payload_order_id

    rows = spark.createDataFrame([("{}",)], "payload string").withColumns({
        "doc_seq": F.lit(1), "mongo_id": F.lit("m"), "source_collection": F.lit("c"), "bronze_id": F.lit(1),
        "batch_id": F.lit("b"), "first_doc_seq": F.lit(1), "payload_hash": F.lit("h")})
    frames = [rows.select(use(F.col("payload"))) for use in (parse_json_strict, canonical_json, payload_order_id)]
    for df in [*frames, bronze_ingest(rows, "b", 1), classify_orders(rows), repair_orders(rows)]:
        assert df._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1


def test_falsy_values_are_told_from_their_text(spark):
    from strata.functions.json_values import is_falsy_text, text_value

    texts = ['""', "0", "-0.0", "0e3", "false", "[]", "{}", "null", None, '"0"', '"false"', '" "', "0.5", "[0]", '{"a":0}', "true", '"x"']
    parsed = spark.createDataFrame([(t,) for t in texts], "s string").select(parse_json_strict(F.col("s")).alias("v"))
    told = [r[0] for r in parsed.select(is_falsy_text(text_value(F.col("v")), F.col("v"))).collect()]
    assert told == [r[0] for r in parsed.select(is_falsy(F.col("v"))).collect()] == [True] * 9 + [False] * 8
