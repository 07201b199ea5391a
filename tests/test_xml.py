from shopscope.functions.xml import extract_fields, log_fields, xml_first_text

FIELDS = ("os",)
CASES = [
    ("<r><log><os> a </os><os>b</os></log></r>", " a "),
    ("<r><log><os/><os>b</os></log></r>", None),
    ("<r><log></log></r>", None),
    ("<r><log><z>1</z></log><log><os>c&amp;d</os></log></r>", "c&d"),
    ('<r><log><os k="1">a</os></log></r>', "a"),
    ("<r><log><os>a<![CDATA[<b]]>c</os></log></r>", "a<bc"),
    ("<r><log><os>a<b>x</b>c</os></log></r>", "a"),
    ("<r><log><OS>up</OS></log></r>", None),
    ('<?xml version="1.0"?><r><log><os>decl</os></log></r>', "decl"),
    ("<r><os>top</os><log><os>in</os></log></r>", "in"),
    ("<r><x><log><os>deep</os></log></x></r>", None),
]


def test_first_match_rules():
    for doc, expected in CASES:
        ok, value = extract_fields(doc, FIELDS, any_namespace=False)
        assert ok, doc
        assert value == expected, doc


def test_bad_documents_are_flagged_not_raised():
    for doc in ["<r><log><os>a</log></r>", "<r><log><os>cut", "", None, "<a/><b/>", "<r/>trailing"]:
        ok, value = extract_fields(doc, FIELDS, any_namespace=False)
        assert not ok and value is None


def test_default_namespace():
    doc = '<r xmlns="urn:x"><log><os>ns</os></log></r>'
    assert extract_fields(doc, FIELDS, any_namespace=False) == (True, None)
    assert extract_fields(doc, FIELDS, any_namespace=True) == (True, "ns")


def test_spark_columns(spark):
    docs = [(i, d) for i, (d, _) in enumerate(CASES)] + [(100, "<r><log><os>a</log></r>"), (101, None)]
    df = spark.createDataFrame(docs, "i int, log string")
    rows = {r.i: r for r in df.select("i", log_fields("log").alias("p"), xml_first_text("log", "os").alias("os")).collect()}
    for i, (_, expected) in enumerate(CASES):
        assert rows[i].p.os == expected
        assert rows[i].p.well_formed
    assert rows[100].p.well_formed is False and rows[100].os is None
    assert rows[101].p.well_formed is False and rows[101].os is None
