"""Team-directory API responses landed as rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tryline.sources import schemas
from tryline.sources.documents import parse_document


def as_long(c: str):
    return F.col(c).try_cast("bigint")


DIRECTORY_COLUMNS = [
    "response_id", "team_ref", "name", "slug", "short_name", "gender", "sport_id", "sport_name",
    "sport_slug", "category_id", "category_name", "category_slug", "category_sport_id",
    "country_code", "country_name",
]


def team_directory(directory_responses: DataFrame) -> DataFrame:
    """Successful (status 200, valid JSON) responses flattened to team rows,
    one per response, as an append keeps them."""
    ok = directory_responses.filter(F.col("status_code") == 200)
    doc, valid = parse_document("body", schemas.DIRECTORY_RESPONSE, False)
    d = ok.select("response_id", "team_ref", valid.alias("valid"), doc.data.alias("d")).filter("valid")
    return d.select(
        "response_id",
        "team_ref",
        F.col("d.name").alias("name"),
        F.col("d.slug").alias("slug"),
        F.col("d.shortName").alias("short_name"),
        F.col("d.gender").alias("gender"),
        as_long("d.sport.id").alias("sport_id"),
        F.col("d.sport.name").alias("sport_name"),
        F.col("d.sport.slug").alias("sport_slug"),
        as_long("d.category.id").alias("category_id"),
        F.col("d.category.name").alias("category_name"),
        F.col("d.category.slug").alias("category_slug"),
        as_long("d.category.sport.id").alias("category_sport_id"),
        F.col("d.country.alpha2").alias("country_code"),
        F.col("d.country.name").alias("country_name"),
    )


# SQL of ``team_directory`` over a table named ``directory_responses``.
TEAM_DIRECTORY_SQL = """
SELECT response_id, team_ref,
       json_extract_string(body, '$.data.name') AS name,
       json_extract_string(body, '$.data.slug') AS slug,
       json_extract_string(body, '$.data.shortName') AS short_name,
       json_extract_string(body, '$.data.gender') AS gender,
       TRY_CAST(json_extract_string(body, '$.data.sport.id') AS BIGINT) AS sport_id,
       json_extract_string(body, '$.data.sport.name') AS sport_name,
       json_extract_string(body, '$.data.sport.slug') AS sport_slug,
       TRY_CAST(json_extract_string(body, '$.data.category.id') AS BIGINT) AS category_id,
       json_extract_string(body, '$.data.category.name') AS category_name,
       json_extract_string(body, '$.data.category.slug') AS category_slug,
       TRY_CAST(json_extract_string(body, '$.data.category.sport.id') AS BIGINT) AS category_sport_id,
       json_extract_string(body, '$.data.country.alpha2') AS country_code,
       json_extract_string(body, '$.data.country.name') AS country_name
FROM directory_responses
WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
"""
