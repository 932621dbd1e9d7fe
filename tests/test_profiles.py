"""Profiling and search jobs against their SQL statements, on two data sizes."""

import pytest

from tests.compare import assert_same
from tripleflow.plans import profiles

CASES = [
    (profiles.schema_elements, profiles.SCHEMA_ELEMENTS_SQL),
    (profiles.classes_in_use, profiles.CLASSES_IN_USE_SQL),
    (profiles.object_properties, profiles.OBJECT_PROPERTIES_SQL),
    (profiles.data_properties, profiles.DATA_PROPERTIES_SQL),
    (profiles.used_properties, profiles.USED_PROPERTIES_SQL),
    (profiles.typed_entities, profiles.TYPED_ENTITIES_SQL),
    (profiles.top_predicates, profiles.TOP_PREDICATES_SQL),
    (profiles.class_counts, profiles.CLASS_COUNTS_SQL),
    (profiles.property_counts, profiles.PROPERTY_COUNTS_SQL),
    (profiles.relationships_of, profiles.RELATIONSHIPS_OF_SQL),
    (profiles.orphans, profiles.ORPHANS_SQL),
    (profiles.two_cycles, profiles.TWO_CYCLES_SQL),
    (profiles.full_text_search, profiles.FULL_TEXT_SEARCH_SQL),
    (profiles.count_triples, profiles.COUNT_TRIPLES_SQL),
    (profiles.class_freq, profiles.CLASS_FREQ_SQL),
    (profiles.graph_stats, profiles.GRAPH_STATS_SQL),
    (profiles.sample_triples, profiles.SAMPLE_TRIPLES_SQL),
    (profiles.hash_subjects, profiles.HASH_SUBJECTS_SQL),
    (profiles.iri_local_names, profiles.IRI_LOCAL_NAMES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("dataset", ["sf_small", "odd_root"])
def test_matches_sql(spark, request, dataset, job, sql):
    root = request.getfixturevalue(dataset)
    assert_same(job(spark, root), sql, root)


def test_capped_stats_saturate(spark, sf_medium):
    row = profiles.capped_stats(spark, sf_medium).collect()[0]
    exact = profiles.graph_stats(spark, sf_medium).collect()[0]
    assert row.unique_subjects == min(1000, exact.unique_subjects)
    assert row.unique_predicates == min(1000, exact.unique_predicates)
    assert row.unique_objects == min(1000, exact.unique_objects)
    assert len(row.class_freq) <= 100
    for cls, n in row.class_freq.items():
        assert exact.class_freq[cls] == n


def test_approx_stats_within_bound(spark, sf_medium, odd_root):
    for root in (sf_medium, odd_root):
        est = profiles.approx_graph_stats(spark, root).collect()[0]
        exact = profiles.graph_stats(spark, root).collect()[0]
        for name in ("triple_count", "unique_subjects", "unique_predicates", "unique_objects"):
            assert abs(est[name] - exact[name]) <= 0.05 * exact[name], name


MORE = [
    (profiles.term_kind_profile, profiles.TERM_KIND_PROFILE_SQL),
    (profiles.format_solution_lines, profiles.FORMAT_SOLUTION_LINES_SQL),
]


@pytest.mark.parametrize("job,sql", MORE, ids=[c[0].__name__ for c in MORE])
def test_reports_match_sql(spark, sf_small, odd_root, job, sql):
    for root in (sf_small, odd_root):
        assert_same(job(spark, root), sql, root)


def test_bindings_json_follow_top_predicates(spark, sf_small):
    import json
    lines = profiles.format_bindings_json(spark, sf_small).orderBy("line_no").collect()
    top = profiles.top_predicates(spark, sf_small).orderBy("rank").collect()
    assert [json.loads(r.json) for r in lines] == [
        {"pred": t.pred, "triples": str(t.triples)} for t in top]


def test_exploration_report_layout(spark, sf_small):
    rows = profiles.exploration_report(spark, sf_small).orderBy("line_no").collect()
    assert rows[0].line == "# RDF Exploration Report" and rows[0].section is None
    headings = [r.line for r in rows if r.line.startswith("## ")]
    assert headings == ["## Classes", "## Used Properties", "## Top Predicates"]
    assert [r.line_no for r in rows] == list(range(len(rows)))
    top = profiles.top_predicates(spark, sf_small).orderBy("rank").collect()
    body = [r.line for r in rows if r.section == "Top Predicates"][3:]
    assert body == [f"| {t.pred} | {t.triples} |" for t in top]


def test_failing_section_shows_error(spark):
    from pyspark.sql import functions as F
    bad = spark.range(3).select(F.raise_error(F.lit("boom")).alias("a"), F.lit(1).alias("b"))
    lines = profiles._section_rows(spark, "Broken", bad, ["a", "b"], [F.col("b")])
    assert lines[0] == "## Broken" and lines[1].startswith("Error: ")
