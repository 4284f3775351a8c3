"""Parse raw feed pages into typed contracts and audit the data dropped during ingestion."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    expr,
    length,
    lit,
    struct,
    substring,
    when,
)

from tenderloom.functions.documents import DOCUMENT, Json, with_parsed_json
from tenderloom.functions.lists import empty_if_null
from tenderloom.functions.text import null_if_empty
from tenderloom.functions.times import parse_iso_timestamp
from tenderloom.operators.joins import join_dimension
from tenderloom.operators.merge import find_new_rows
from tenderloom.operators.ranking import first_per_group
from tenderloom.schemas import MONEY, PERCENT
from tenderloom.session import materialize

# Maximum length in characters of each text field in the contracts table.
FIELD_WIDTHS = {
    "reg_num": 50,
    "purchase_number": 50,
    "plan_number": 50,
    "position_number": 50,
    "currency_code": 10,
    "stage": 10,
    "customer": 12,
}
LIST_FIELDS = ("suppliers", "ktru", "okpd2")
TIME_FIELDS = {
    "published_at": "timestamp",
    "updated_at": "timestamp",
    "exe_start": "date",
    "exe_end": "date",
}
DEFAULT_CURRENCY = "RUB"

ARRIVAL_ORDER = ["page_id", "record_index"]

_RECORD = Json("record")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace each page's body with `outcome` and `records`. `records` is null unless the outcome is 'ok'."""
    responses = pages.withColumn("body", expr("if(status_code = 200, body, NULL)"))
    outcome = expr("""CASE WHEN status_code IS DISTINCT FROM 200 THEN 'failed'
                WHEN document IS NULL THEN 'unparsable'
                WHEN records IS NULL THEN 'not_array'
                ELSE 'ok' END""")
    parsed_pages = with_parsed_json(responses, "body").withColumn(
        "records", DOCUMENT.elements()
    )
    return parsed_pages.withColumn("outcome", outcome).drop("body", "document")


def explode_page_records(pages: DataFrame) -> DataFrame:
    """Explode valid pages into one row per record, with `page_id`, `record_index` and the variant `record`."""
    parsed_pages = parse_pages(pages.filter("status_code = 200"))
    return parsed_pages.selectExpr(
        "page_id", "posexplode_outer(records) AS (record_index, record)"
    ).filter("record_index IS NOT NULL")


def _truncate_field(field: str) -> Column:
    return substring(_RECORD[field].text(), 1, FIELD_WIDTHS[field])


def _parse_price() -> Column:
    return _RECORD["price"].decimal(MONEY)


def _parse_stage() -> Column:
    return coalesce(_truncate_field("stage"), lit(""))


def _parse_time_field(field: str) -> Column:
    return parse_iso_timestamp(_RECORD[field].text()).cast(TIME_FIELDS[field])


def normalize_contracts(records: DataFrame, as_of: datetime) -> DataFrame:
    """Parse records with a non-null key into typed columns, keeping arrival order and the raw record as `source`.

    Unparsable values become null and never cause the record or page to be dropped.
    """
    fields = {
        "reg_num": _truncate_field("reg_num"),
        "purchase_number": null_if_empty(_truncate_field("purchase_number")),
        "plan_number": null_if_empty(_truncate_field("plan_number")),
        "position_number": null_if_empty(_truncate_field("position_number")),
        "subject": _RECORD["subject"].text(),
        "price": _parse_price(),
        "currency_code": coalesce(
            _truncate_field("currency_code"), lit(DEFAULT_CURRENCY)
        ),
        "stage": _parse_stage(),
        "customer": null_if_empty(_truncate_field("customer")),
        **{field: empty_if_null(_RECORD[field].texts()) for field in LIST_FIELDS},
        "region_code": _RECORD["region"].integer(),
        **{field: _parse_time_field(field) for field in TIME_FIELDS},
        "source": _RECORD.json(),
        "created_at": lit(as_of),
    }
    return (
        records.withColumns(fields)
        .selectExpr(*fields, *ARRIVAL_ORDER)
        .filter("reg_num IS NOT NULL")
    )


def extract_new_contracts(
    contracts: DataFrame, parsed_pages: DataFrame, as_of: datetime
) -> DataFrame:
    """Extract the first record of each contract not yet stored from `parse_pages` output, with its `page_id`.

    Deduplication and the existence check use only the keys, so only the selected records are normalized.
    """
    keys = parsed_pages.selectExpr(
        "page_id", "posexplode(records) AS (record_index, record)"
    )
    keys = keys.select(
        _truncate_field("reg_num").alias("reg_num"), *ARRIVAL_ORDER
    ).filter("reg_num IS NOT NULL")
    new_keys = find_new_rows(
        contracts, first_per_group(keys, ["reg_num"], ARRIVAL_ORDER), ["reg_num"]
    )
    selected_pages = parsed_pages.join(
        new_keys.groupBy("page_id").agg(collect_list("record_index").alias("chosen")),
        "page_id",
    )
    explode_expr = "inline(transform(chosen, place -> struct(place AS record_index, records[place] AS record)))"
    return normalize_contracts(
        selected_pages.selectExpr("page_id", explode_expr), as_of
    ).drop("record_index")


def audit_pages(pages: DataFrame, contracts: DataFrame) -> DataFrame:
    """Report each page's outcome and its `keyless`, `known`, `inserted` and `repeated` record counts."""
    record_counts = materialize(
        parse_pages(pages)
        .selectExpr(
            "page_id", "outcome", "posexplode_outer(records) AS (record_index, record)"
        )
        .groupBy("page_id", "outcome", _truncate_field("reg_num").alias("reg_num"))
        .agg(count("record_index").alias("copies"))
    )
    first_pages = (
        record_counts.filter("reg_num IS NOT NULL")
        .groupBy("reg_num")
        .agg(F.min("page_id").alias("first_page"))
    )
    new_keys = first_pages.join(contracts, "reg_num", "left_anti")
    return (
        join_dimension(record_counts, new_keys, ["reg_num"], "left")
        .groupBy("page_id", "outcome")
        .agg(
            expr("sum(copies) AS records"),
            expr("sum(if(reg_num IS NULL, copies, 0)) AS keyless"),
            expr(
                "sum(if(reg_num IS NOT NULL AND first_page IS NULL, copies, 0)) AS known"
            ),
            expr("count_if(first_page = page_id) AS inserted"),
        )
        .selectExpr("*", "records - keyless - known - inserted AS repeated")
    )


def find_field_errors(records: DataFrame) -> DataFrame:
    """Return one row per value that ingestion would drop, clear or truncate, with the full record as `raw_record`."""
    typed_fields = {"price": _parse_price(), "region": _RECORD["region"].integer()} | {
        name: _parse_time_field(name) for name in TIME_FIELDS
    }

    def is_unparsable(field: str, parsed_value: Column) -> Column:
        return parsed_value.isNull() & (_RECORD[field].text() != "")

    error_cols = {
        **{
            name: when(length(_RECORD[name].text()) > width, "too_long")
            for name, width in FIELD_WIDTHS.items()
        },
        **{
            name: when(is_unparsable(name, _RECORD[name].texts()), "not_list")
            for name in LIST_FIELDS
        },
        **{
            name: when(is_unparsable(name, value), "unreadable")
            for name, value in typed_fields.items()
        },
    }
    has_key = _RECORD["reg_num"].text().isNotNull()
    error_cols["reg_num"] = when(has_key, error_cols["reg_num"]).otherwise("missing")
    return (
        records.withColumns(error_cols | {"has_key": has_key})
        .unpivot(
            [*ARRIVAL_ORDER, "has_key", "record"], list(error_cols), "field", "problem"
        )
        .filter("problem IS NOT NULL AND (has_key OR field = 'reg_num')")
        .select(*ARRIVAL_ORDER, "field", "problem", _RECORD.json().alias("raw_record"))
    )


def find_ignored_amendments(records: DataFrame, contracts: DataFrame) -> DataFrame:
    """Find stored contracts whose latest feed record has a different price or stage."""
    terms = struct(
        *ARRIVAL_ORDER, _parse_price().alias("price"), _parse_stage().alias("stage")
    )
    latest_records = (
        records.select(
            _truncate_field("reg_num").alias("reg_num"), terms.alias("terms")
        )
        .groupBy("reg_num")
        .agg(F.max("terms").alias("latest"), count("*").alias("deliveries"))
    )
    return (
        contracts.join(latest_records, "reg_num")
        .selectExpr(
            "reg_num",
            "price AS stored_price",
            "latest.price AS feed_price",
            "coalesce(stage, '') AS stored_stage",
            "latest.stage AS feed_stage",
            "deliveries",
        )
        .filter(
            "stored_price IS DISTINCT FROM feed_price OR stored_stage <> feed_stage"
        )
    )


def promote_source_fields(contracts: DataFrame) -> DataFrame:
    """Add or recompute `method`, `funding_level` and `advance_pct` from each contract's raw record."""

    def parse_string(field: Json) -> Column:
        return when(field.is_string(), null_if_empty(field.text()))

    promoted_cols = {
        "method": parse_string(DOCUMENT["method"]),
        "funding_level": parse_string(DOCUMENT["funding"]["level"]),
        "advance_pct": DOCUMENT["funding"]["advance_pct"].decimal(PERCENT),
    }
    return (
        with_parsed_json(contracts, "source")
        .withColumns(promoted_cols)
        .drop("document")
    )
