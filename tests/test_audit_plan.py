"""Query plan test that guards against redundant copies of variant sections in the field audit."""

from salesfolio.quality.fields import _count_field_types
from salesfolio.sources.schemas import SECTION_COLUMNS
from tests.comparing import values


def test_section_is_unpacked_with_single_variant_cast(spark, capsys):
    text = '[{"a": 1}, 5, null, [{"b": 1}], {"a": {"x": 1}}, {"a": {"y": "z"}}, {}]'
    exprs = (
        f"parse_json({'text' if name == 'trend' else 'string(NULL)'}) AS {name}"
        for name in SECTION_COLUMNS
    )
    sections_df = spark.createDataFrame(
        [("HRM", text)], "origin string, text string"
    ).selectExpr("origin", *exprs)
    fields_df = _count_field_types(sections_df)
    fields_df.explain()
    assert capsys.readouterr().out.count("variant_get(") == 1
    counts = values(fields_df.filter("objects > 0"), "section", "field", "objects")
    assert counts == [("trend", "a", 1), ("trend", "a", 2), ("trend", None, 1)]
