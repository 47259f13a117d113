"""Columns of the input pass through, whatever their names."""

from pyspark.sql import functions as F

from tryline.llm import line_templates, quality, urls

NAMES = ["c", "w", "l", "odds", "shape", "places", "template", "template_places", "template_doc", "doc", "of_words", "of_lines", "of_characters", "count", "word", "words", "line"]


def test_extra_columns_pass_through(spark):
    text = "The harbour was quiet that morning, as two boats had left long before dawn and nobody in town knew where they went or why. "
    rows = [(k, f"{text}{k}\nshared line", "en", "s", f"http://a{k}.example/x/{k}") for k in range(20)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string, url string").withColumns({n: F.lit(n) for n in NAMES})
    results = [quality.keep_good(docs), line_templates.drop_template_lines(docs), urls.judge_urls(docs, [])]
    for result in results:
        found = result.select("doc_id", *NAMES).collect()
        assert len(found) == 20 and all(r[n] == n for r in found for n in NAMES)
