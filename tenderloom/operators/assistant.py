"""Answer chat questions by querying the tables.

Each question is split into *requests*: one topic in one scope, one participant or one tender.
Each distinct request is aggregated once and formatted as a sentence that states its scope.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    format_string,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    to_date,
    to_json,
    when,
)

from tenderloom.functions.lists import distinct_non_empty, empty_if_null
from tenderloom.functions.numbers import mean_price
from tenderloom.functions.text import null_if_empty, format_value
from tenderloom.operators.bidding import build_bid_advice
from tenderloom.operators.chat import format_for_channel
from tenderloom.operators.dumping import USABLE_CHECK_FILTER
from tenderloom.operators.joins import (
    join_dimension,
    materialize_with_keys,
    filter_by_keys,
)
from tenderloom.operators.monitor import expire_purchases
from tenderloom.operators.participants import customer_profiles, supplier_profiles
from tenderloom.operators.questions import (
    SCOPE_COLUMNS,
    TOPIC_PATTERNS,
    parse_questions,
)
from tenderloom.operators.ranking import argmax
from tenderloom.schemas import TEXT_LIST
from tenderloom.session import materialize
from tenderloom.settings import Rules

Tables = dict[str, DataFrame]

# Maps each topic to a label for what is counted and an answer template. The template arguments are the item
# count, total weight, mean value, top item by weight, that item's weight and the non-null value count.
TOPIC_TEMPLATES = {
    "niches": (
        "Stored niches",
        "%1$s, of which %6$s verified. The busiest is %4$s, with %5$s contracts.",
    ),
    "suppliers": (
        "Suppliers in all stored contracts",
        "%1$s. The most active is %4$s, with %5$s contracts.",
    ),
    "candidates": (
        "Candidate suppliers, kept nationwide",
        "%1$s. The most active is %4$s, with %5$s contracts.",
    ),
    "customers": (
        "Customers in all stored contracts",
        "%1$s. The most active is %4$s, with %5$s contracts.",
    ),
    "contracts": ("Stored contracts of any date", "%2$s. The mean price is %3$s RUB."),
    "discounts": (
        "Dumping checks, kept by market",
        "%2$s. The mean discount is %3$s%%.",
    ),
    "tenders": ("Open tracked tenders", "%2$s. The mean starting price is %3$s RUB."),
}
NO_PROFILE = "No stored contract names it as a supplier, and no recent one in the price band as a customer."
NOT_UNDERSTOOD = "Not understood: %s."
HELP = (
    f"Not understood. Ask about {', '.join(TOPIC_PATTERNS)}; name regions, KTRU codes or taxpayer ids to narrow "
    "it down, or a purchase number for advice on that tender."
)

# Limit requests per question so that the answers fit in one chat message.
MAX_REQUESTS = 30
TOO_MANY_REQUESTS = (
    f"This takes more than {MAX_REQUESTS} answers. Please ask for less at once."
)

# An empty string is a wildcard for region, code or participant. Tender requests store the purchase number in `inn`.
_REQUEST_COLUMNS = ["topic", "region", "code", "inn"]
_PARTICIPANT, _TENDER = "participant", "tender"


def answer_questions(
    questions: DataFrame,
    history: DataFrame,
    tables: Tables,
    as_of: datetime,
    rules: Rules = Rules(),
) -> DataFrame:
    """Answer messages numbered by `turn`, returning each `question`, its parsed topics and scope, and the reply as `text`."""
    parsed = parse_questions(questions, history, rules)
    parsed = materialize(parsed.withColumn("lists", _request_lists()))
    requests = parsed.filter(_request_count() <= MAX_REQUESTS).select("turn", "lists")
    for name in _REQUEST_COLUMNS:
        requests = requests.withColumn(name, explode(f"lists.{name}"))
    distinct_requests = materialize(requests.select(*_REQUEST_COLUMNS).distinct())

    def get_ids(topic: str, name: str) -> DataFrame:
        return distinct_requests.filter(col("topic") == topic).select(
            col("inn").alias(name)
        )

    findings = (
        _aggregate_topic_facts(_build_topic_facts(tables, as_of), distinct_requests)
        .union(
            _combine_sentences(
                _PARTICIPANT,
                _describe_participants(
                    get_ids(_PARTICIPANT, "inn"), tables["contracts"], as_of, rules
                ),
            )
        )
        .union(
            _combine_sentences(
                _TENDER,
                _describe_tenders(
                    get_ids(_TENDER, "purchase_number"), tables, as_of, rules
                ),
            )
        )
    )
    no_data_messages = [
        when(col("topic") == topic, f"{label}: none.")
        for topic, (label, _) in TOPIC_TEMPLATES.items()
    ]
    line = concat_ws(
        ". ", _format_heading(), coalesce("finding", *no_data_messages, lit(NO_PROFILE))
    )
    lines = sort_array(collect_list(line)).alias("lines")
    replies = (
        join_dimension(requests, findings, _REQUEST_COLUMNS, "left")
        .groupBy("turn")
        .agg(lines)
    )

    parse_warning = when(
        size("unclear") > 0, format_string(NOT_UNDERSTOOD, array_join("unclear", ", "))
    )
    error_reply = when(_request_count() > MAX_REQUESTS, TOO_MANY_REQUESTS).when(
        isnull("lines") & parse_warning.isNull(), HELP
    )
    answers = parsed.join(replies, "turn", "left").withColumnRenamed("text", "question")
    answers = answers.withColumn(
        "text", error_reply.otherwise(concat_ws("\n", parse_warning, "lines"))
    )
    return format_for_channel(answers.drop("lists", "lines"), rules)


def build_history_entries(
    history: DataFrame, answers: DataFrame, as_of: datetime
) -> DataFrame:
    """Build the messages to append to the chat history: each question followed by its answer."""
    next_seq = history.selectExpr("coalesce(max(seq) + 1, 0)").scalar()
    return answers.selectExpr(
        "*", "stack(2, 0, 'human', question, 1, 'ai', text) AS (side, type, content)"
    ).select(
        (next_seq + F.expr("2 * turn + side")).alias("seq"),
        "session_id",
        to_json(struct("type", "content")).alias("message"),
        lit(as_of).alias("created_at"),
    )


def _request_lists() -> Column:
    """Build a struct with one array of values per request column. A question's requests are their Cartesian product."""

    def build_struct(*arrays: Column) -> Column:
        return struct(
            *[
                array.cast(TEXT_LIST).alias(name)
                for name, array in zip(_REQUEST_COLUMNS, arrays)
            ]
        )

    wildcard = lit([""])
    scope = [
        when(size(name) > 0, col(name)).otherwise(wildcard)
        for name in SCOPE_COLUMNS[:3]
    ]
    return (
        when(
            size("tenders") > 0,
            build_struct(lit([_TENDER]), wildcard, wildcard, col("tenders")),
        )
        .when(size("topics") > 0, build_struct(col("topics"), *scope))
        .otherwise(build_struct(lit([_PARTICIPANT]), wildcard, wildcard, col("inns")))
    )


def _request_count() -> Column:
    return reduce(
        Column.__mul__,
        [size(f"lists.{name}").cast("long") for name in _REQUEST_COLUMNS],
    )


def _format_heading() -> Column:
    region, code, inn = (null_if_empty(name) for name in _REQUEST_COLUMNS[1:])
    region_label = coalesce(concat(lit("Region "), region), lit("All regions"))
    scope = concat_ws(
        ", ", region_label, concat(lit("code "), code), concat(lit("INN "), inn)
    )
    return when(col("topic") == _TENDER, concat(lit("Tender "), inn)).otherwise(scope)


def _build_topic_facts(tables: Tables, as_of: datetime) -> DataFrame:
    """Union the source rows of all topics into one schema: region, codes, parties, `item`, `weight` and `value`."""

    def select_facts(topic: str, df: DataFrame, **overrides: str) -> DataFrame:
        defaults = {
            "region_code": "region_code",
            "codes": "array(ktru_code)",
            "parties": "NULL",
        }
        defaults |= {"item": "NULL", "weight": "1", "value": "NULL"}
        return df.selectExpr(
            f"'{topic}' AS topic",
            *[f"{expr} AS {name}" for name, expr in (defaults | overrides).items()],
        )

    niches = tables["target_niches"]
    contracts = tables["contracts"]
    supplier_contracts = contracts.withColumn(
        "inn", explode(distinct_non_empty("suppliers"))
    )
    open_tenders, _ = expire_purchases(tables["active_purchases"], as_of)
    all_parties = "array_append(coalesce(suppliers, array()), customer)"
    niche_exprs = {
        "item": "concat(ktru_code, ' in region ', region_code, ' (', status, ')')",
        "weight": "total_contracts",
    }
    candidate_exprs = {
        "region_code": "NULL",
        "parties": "array(inn)",
        "item": "inn",
        "weight": "contracts_count",
    }
    sources = [
        select_facts(
            "niches",
            niches,
            parties="array(winner_inn)",
            value="if(status = 'verified', 1, NULL)",
            **niche_exprs,
        ),
        select_facts(
            "suppliers",
            supplier_contracts,
            codes="ktru",
            parties="array(inn, customer)",
            item="inn",
        ),
        select_facts("candidates", tables["supplier_candidates"], **candidate_exprs),
        select_facts(
            "customers",
            contracts.filter("customer <> ''"),
            codes="ktru",
            parties=all_parties,
            item="customer",
        ),
        select_facts(
            "contracts",
            contracts,
            codes="ktru",
            parties=all_parties,
            value="if(price > 0, price, NULL)",
        ),
        select_facts(
            "discounts",
            tables["dumping_checks"].filter(USABLE_CHECK_FILTER),
            value="dumping_pct",
        ),
        select_facts(
            "tenders",
            open_tenders,
            codes="ktru_codes",
            parties="array(customer_inn)",
            value="max_price",
        ),
    ]
    return reduce(DataFrame.union, sources)


def _aggregate_topic_facts(facts: DataFrame, requests: DataFrame) -> DataFrame:
    """Aggregate the facts for each request. A fact is counted once in every scope it matches."""
    for name, values in {
        "region": F.expr("array(string(region_code))"),
        "code": "codes",
        "inn": "parties",
    }.items():
        facts = facts.withColumn(
            name, explode(array_append(distinct_non_empty(empty_if_null(values)), ""))
        )
    metrics = (
        filter_by_keys(facts, requests, _REQUEST_COLUMNS)
        .groupBy(*_REQUEST_COLUMNS, "item")
        .agg(
            F.sum("weight").alias("item_weight"),
            F.sum("value").alias("total"),
            count("value").alias("valued"),
        )
        .groupBy(*_REQUEST_COLUMNS)
        .agg(
            count("*").alias("items"),
            F.sum("item_weight").alias("weight"),
            mean_price(F.sum("total"), F.sum("valued")).alias("mean"),
            argmax("item", "item_weight").alias("top_item"),
            F.max("item_weight").alias("top_weight"),
            F.sum("valued").alias("values"),
        )
    )
    metric_columns = ["items", "weight", "mean", "top_item", "top_weight", "values"]
    sentences = [
        when(col("topic") == topic, _format_template(": ".join(parts), *metric_columns))
        for topic, parts in TOPIC_TEMPLATES.items()
    ]
    return metrics.select(*_REQUEST_COLUMNS, coalesce(*sentences).alias("finding"))


def _format_template(template: str, *values: Column | str) -> Column:
    return format_string(
        template, *[format_value(value, "unknown") for value in values]
    )


def _combine_sentences(topic: str, sentence_dfs: list[DataFrame]) -> DataFrame:
    """Concatenate the sentences from (ID, sentence) DataFrames, in list order, into one finding per ID."""
    indexed_dfs = [
        df.toDF("inn", "sentence").withColumn("order", lit(index))
        for index, df in enumerate(sentence_dfs)
    ]
    finding = array_join(
        sort_array(collect_list(struct("order", "sentence")))["sentence"], " "
    )
    findings = (
        reduce(DataFrame.union, indexed_dfs)
        .groupBy("inn")
        .agg(finding.alias("finding"))
    )
    return findings.select(lit(topic), lit(""), lit(""), "inn", "finding")


def _describe_participants(
    inns: DataFrame, contracts: DataFrame, as_of: datetime, rules: Rules
) -> list[DataFrame]:
    supplier_contracts = filter_by_keys(
        contracts.withColumn("inn", explode(distinct_non_empty("suppliers"))),
        inns,
        ["inn"],
    )
    customer_contracts = filter_by_keys(contracts, inns.toDF("customer"), ["customer"])
    supplier_summary = _format_template(
        "As a supplier: %s contracts for %s RUB in %s regions, %s completed and %s terminated; "
        "the main customer is %s.",
        *[
            "contracts_count",
            "total_volume",
            "regions_count",
            "completed_count",
            "terminated_count",
            "main_customer",
        ],
    )
    customer_summary = _format_template(
        f"As a customer, in the price band and the last {rules.history_months} months: "
        "%s contracts for %s RUB with %s suppliers, of whom %s has %s%%.",
        *[
            "contracts_count",
            "total_price",
            "unique_suppliers",
            "top_supplier",
            "top_share",
        ],
    )
    return [
        supplier_profiles(
            supplier_contracts.withColumn("suppliers", F.array("inn"))
        ).select("inn", supplier_summary),
        customer_profiles(customer_contracts, as_of, rules).select(
            "customer", customer_summary
        ),
    ]


def _describe_tenders(
    purchase_numbers: DataFrame, tables: Tables, as_of: datetime, rules: Rules
) -> list[DataFrame]:
    join_keys = ["purchase_number"]
    purchase_numbers, requested_keys = materialize_with_keys(
        purchase_numbers, join_keys
    )
    tracked, contracts, checks = (
        join_dimension(tables[name], requested_keys, join_keys, "left_semi")
        for name in ("active_purchases", "contracts", "dumping_checks")
    )
    deadline = to_date("collecting_end")
    safe_range = ["safe_low", "safe_high"]
    terms = _format_template(
        "It is tracked as %s and starts at %s RUB; its deadline is %s.",
        "status",
        "max_price",
        deadline,
    )
    advice = _format_template(
        "Advice, from %s niches: %s. Safe bids are %s to %s RUB.",
        "niches",
        "advice",
        *safe_range,
    )
    award_summary = _format_template(
        "Contracts signed: %s, for %s RUB.", count("*"), F.sum("price")
    )
    discount = when(
        F.expr(USABLE_CHECK_FILTER),
        _format_template("The checked discount is %s%%.", "dumping_pct"),
    )
    return [
        purchase_numbers.join(tracked, join_keys, "left_anti").select(
            *join_keys, lit("It is not tracked, so there is no advice.")
        ),
        tracked.select(*join_keys, terms),
        expire_purchases(tracked, as_of)[1].select(*join_keys, lit("Bids are closed.")),
        build_bid_advice(tracked, tables["target_niches"], as_of, rules).select(
            *join_keys, advice
        ),
        contracts.groupBy(*join_keys).agg(award_summary),
        purchase_numbers.join(checks, join_keys, "left").select(
            *join_keys, discount.otherwise("Its discount is not known.")
        ),
    ]
