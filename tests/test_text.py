"""Cleaning, key and label expressions against plain-Python statements."""

from pyspark.sql import functions as F

from retentio.functions import parse, text

# Invented raw values in the shapes the extracts show: accents, suffixes,
# odd whitespace, ligatures, digits, NULL.
SAMPLES = [
    " Vale Pré-Pago! ", "MANAUS/AM 2", "123", None, "", "   ", "\tPorto Tucunaré ",
    "PORTO TUCUNARÉ/XA 2", "São  Brás do Igarapé", "ﬁlé ﬂor", "ŀa", "Ǆ", "İstanbul", "x y",
    "a  b", "Nova Piraíba-XA", "d'oeste", "  são   PAULO", "½ lagoa", "Ａｂｃ", "x y", "ß",
    "\x1cLagoa\x1f", "ŉ", "crème brûlée", "Æsir", "Øresund", "ł",
]


def python_display_label(value):
    if value is None:
        return None
    return " ".join(w[:1].upper() + w[1:].lower() for w in value.split())


def python_trim(value):
    return None if value is None else value.strip()


def run(spark, expr_fn):
    df = spark.createDataFrame([(s,) for s in SAMPLES], "s string")
    return [r[0] for r in df.select(expr_fn(F.col("s"))).collect()]


def test_match_key_examples(spark):
    pairs = {
        " Vale Pré-Pago! ": "vale pre pago", "PORTO TUCUNARÉ/XA 2": "porto tucunare xa", "São  Brás do Igarapé": "sao bras do igarape",
        "d'oeste": "d oeste", "crème brûlée": "creme brulee", "ﬁlé ﬂor": "file flor", "Ａｂｃ": "abc", "123": "", "   ": "",
    }
    df = spark.createDataFrame([*pairs.items(), (None, "")], "s string, want string")
    for row in df.select("s", "want", text.match_key(F.col("s")).alias("got")).collect():
        assert row.got == row.want, row.s


def test_match_key_is_idempotent(spark):
    df = spark.createDataFrame([(s,) for s in SAMPLES], "s string")
    once = df.select(text.match_key(F.col("s")).alias("k"))
    twice = once.select(F.col("k"), text.match_key(F.col("k")).alias("k2"))
    assert all(r.k == r.k2 for r in twice.collect())


def test_trim_is_unicode_aware(spark):
    assert run(spark, text.unicode_trim) == [python_trim(s) for s in SAMPLES]


def test_display_label(spark):
    got = dict(zip(SAMPLES, run(spark, text.display_label)))
    assert got["  são   PAULO"] == "São Paulo"
    assert got["d'oeste"] == "D'oeste"
    assert got["   "] == ""
    assert got[None] is None
    for s in SAMPLES:
        if s is not None and s.isascii():
            assert got[s] == python_display_label(s)


def test_title_word_runs(spark):
    df = spark.createDataFrame([("d'oeste",), ("tucunaré/xa",), ("PORTO 2a",), (None,)], "s string")
    got = [r[0] for r in df.select(text.title_word_runs(F.col("s"))).collect()]
    assert got == ["D'Oeste", "Tucunaré/Xa", "Porto 2A", None]


def test_blank_to_null_rule(spark):
    values = ["NA", " NA ", "na", "", "  ", " ", None, "#N/A", "null", "x"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(text.blank_to_null(F.col("s"))).collect()]
    assert got == [None, " NA ", "na", None, None, None, None, None, None, "x"]


def test_normalize_name_spark_equals_python(spark):
    names = [" id pessoa ", "Valor (R$)", "Nível--Cliente", "Num. Loja", "Observação", "__x__", "straße", "a b"]
    df = spark.createDataFrame([(n,) for n in names], "s string")
    got = [r[0] for r in df.select(text.normalize_name(F.col("s"))).collect()]
    assert got == [text.python_normalize_name(n) for n in names]
    assert got[:3] == ["ID_PESSOA", "VALOR_R", "NÍVEL_CLIENTE"]
    assert text.python_normalize_name(got[2]) == got[2]


def test_parse_dates(spark):
    values = ["2024-01-05", "2024-1-5", "03/04/2023", "2024-02-30", "31/12/2023", "00/00/0000", "2023-13-01",
              "ontem", "2024-01-05 7:03:04", "2024-01-05 07:03", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse.parse_timestamp(F.col("s"))).collect()]
    import datetime as dt
    assert got == [dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 5), dt.datetime(2023, 3, 4), None, None, None,
                   None, None, dt.datetime(2024, 1, 5, 7, 3, 4), None, None]


def test_parse_numbers(spark):
    from decimal import Decimal
    values = ["10.005", "1e3", "12,50", "abc", "0.004", "-10.005", "R$ 5", "NaN", "inf", "1 000", ".5", "5.",
              "99999999999999999", "1.5E2"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    rows = df.select(parse.parse_double(F.col("s")).alias("d"), parse.parse_cents(F.col("s")).alias("c")).collect()
    assert [r.c for r in rows] == [Decimal("10.01"), Decimal("1000.00"), None, None, Decimal("0.00"), Decimal("-10.01"),
                                  None, None, None, None, Decimal("0.50"), Decimal("5.00"), None, Decimal("150.00")]
    assert rows[0].d == 10.005 and rows[2].d is None and rows[7].d is None


def test_parse_ids(spark):
    values = ["1000001986", "1000004830.0", "7.00", "7.5", "abc", "+12", "99999999999999999999", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse.parse_id(F.col("s"))).collect()]
    assert got == [1000001986, 1000004830, 7, None, None, 12, None, None]


def test_tier_rounding(spark):
    from decimal import Decimal
    df = spark.createDataFrame([(2.5,), (-2.5,), (3.0,), (1234567.0,), (None,)], "d double")
    got = [r[0] for r in df.select(parse.round_tier(F.col("d"))).collect()]
    assert got == [Decimal("3"), Decimal("-3"), Decimal("3"), None, None]


def test_parsed_dates_do_not_depend_on_the_session_time_zone(spark):
    import datetime as dt
    # 2018-11-04 00:00 does not exist as local time in America/Sao_Paulo
    # (clocks jumped to 01:00); a wall-clock value must still keep it.
    values = ["2018-11-04", "2018-11-04 00:30:00", "11/4/2018"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        got = [r[0] for r in df.select(parse.parse_timestamp(F.col("s"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [dt.datetime(2018, 11, 4), dt.datetime(2018, 11, 4, 0, 30), dt.datetime(2018, 11, 4)]
