"""Build first-page URLs from the URL template table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlake.functions.links import canonical_id, fill_template, percent_encode
from threadlake.operators.skew import skew_join


def get_templates(templates: DataFrame, *kinds: str) -> dict[str, str]:
    """Collect the URL templates for the given kinds. The table has one row per kind."""
    matching_templates = templates.where(F.col("kind").isin(*kinds)).select(
        "kind", "url_template"
    )
    return dict(matching_templates.collect())


def with_first_url(
    df: DataFrame, templates: DataFrame, kind: str, **values: str
) -> DataFrame:
    """Add ``url`` by filling the template for ``kind`` from columns; null if it has no template."""
    template = F.lit(get_templates(templates, kind).get(kind)).cast("string")
    return df.withColumn("url", fill_template(template, **values))


def build_request_urls(runs: DataFrame, templates: DataFrame) -> DataFrame:
    """Return each run's normalized ``subject``, first ``url`` and any validation ``problem``."""
    question_id, answer_id = (
        canonical_id(
            F.regexp_extract("subject_id", r"\A([^/]*)/([^/]*)\z", group_index)
        )
        for group_index in (1, 2)
    )
    is_search = F.expr("kind = 'search'")
    is_answer = F.expr("kind = 'answer'")
    subject = (
        F.when(is_search, F.expr("nullif(subject_id, '')"))
        .when(is_answer, F.concat(question_id, F.lit("/"), answer_id))
        .otherwise(canonical_id("subject_id"))
    )
    url = (
        F.when(is_search, fill_template("url_template", id=percent_encode("subject")))
        .when(
            is_answer,
            fill_template("url_template", question_id=question_id, answer_id=answer_id),
        )
        .otherwise(fill_template("url_template", id="subject"))
    )
    problem_sql = """
        CASE WHEN url_template IS NULL THEN 'no_template'
             WHEN subject IS NULL THEN 'bad_subject' END AS problem"""
    return (
        skew_join(runs, templates, ["kind"], "left", salt_by=["run_id"])
        .withColumn("subject", subject)
        .select("run_id", "kind", "subject", url.alias("url"), F.expr(problem_sql))
    )
