"""Extract topics and scope (regions, codes, participants and tenders) from chat questions.

Russian and English questions are parsed by keyword matching. A follow-up inherits omitted values from
earlier in its session. Invalid scope references are reported rather than ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    when,
)

from tenderloom.functions.documents import DOCUMENT, with_parsed_json
from tenderloom.functions.text import extract_digit_sequences
from tenderloom.operators.chat import session_context
from tenderloom.operators.joins import join_dimension, filter_by_keys
from tenderloom.operators.sequences import forward_fill
from tenderloom.schemas import INN_DIGITS, PURCHASE_NUMBER_DIGITS, TEXT_LIST
from tenderloom.settings import Rules

# Keyword patterns for each topic, matched against whole lowercase words.
TOPIC_PATTERNS = {
    "niches": r"ниш\w{0,3}|niches?",
    "suppliers": r"поставщик\w*|suppliers?",
    "candidates": r"кандидат\w*|candidates?",
    "customers": r"заказчик\w*|customers?",
    "contracts": r"контракт\w*|цен(?:[аыеу]|ой|ам|ами|ах)?|объ[её]м\w*|спрос[аеу]?|contracts?|prices?|volumes?|demand",
    "discounts": r"скид(?:к\w+|ок)|демпинг\w*|риск\w*|discounts?|dumping|risks?",
    "tenders": r"закуп(?:к\w+|ок)|тендер\w*|tenders?|purchases?",
}

SCOPE_COLUMNS = ["regions", "codes", "inns", "tenders"]

_REGION_WORD_PATTERN = r"(?:регион\w*|regions?)"
_NUMBER_LIST_PATTERN = r"(?<![\w.-])[0-9]{1,4}(?:\s*(?:,|и|или|and|or)\s*[0-9]{1,4})*(?![0-9]|[.-][0-9]|-фз)"
_REGION_LIST_PATTERN = rf"(?U)\b{_REGION_WORD_PATTERN}\s*(?:№\s*)?{_NUMBER_LIST_PATTERN}|{_NUMBER_LIST_PATTERN}(?:-?о?[мй])?\s+{_REGION_WORD_PATTERN}\b(?!\s*№?\s*[0-9])"
_KTRU_CODE_PATTERN = r"(?<![0-9])\d\d\.\d\d\.\d\d\.\d{3}-\d{8}(?![0-9])"

# Matches anything that looks like a code, an ID or a law number.
_REFERENCE_PATTERN = r"\d\d\.\d\d\.\d\d\.\d+(?:-\d*)?|\d{7,}|\d+-фз"

# "Supplier" or "customer" before a taxpayer ID labels the ID and is not a topic.
_ROLE_BEFORE_INN_PATTERN = (
    r"(?U)\b(?:поставщик|заказчик|supplier|customer)\w*(?=\W*(?:инн|inn)?\W*[0-9]{7})"
)

_FOLLOW_UP_PATTERN = r"(?U)^\W*(?:а|и|and|what about)\b"
_CONTEXT_REFERENCE_PATTERN = r"(?U)\b(?:там|there)\b"
_ANY_REGION_PATTERN = rf"(?U)\b(?:вс[её]\w*|all|any)\s+{_REGION_WORD_PATTERN}|\bпо стране\b|\bnationwide\b"
_RESET_SCOPE_PATTERN = r"(?U)\b(?:всего|в целом|in total|overall)\b"


def parse_questions(
    questions: DataFrame, history: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Add the array columns `topics`, `unclear` and those in `SCOPE_COLUMNS` to questions ordered by `turn`.

    A follow-up inherits omitted values from the session's earlier questions, falling back to the user's
    messages in the session history. Small talk has no topics and leaves the context unchanged.
    """
    context_cols = ["topics", *SCOPE_COLUMNS]
    user_messages = (
        with_parsed_json(
            session_context(filter_by_keys(history, questions, ["session_id"]), rules),
            "message",
        )
        .filter(DOCUMENT["type"].text() == "human")
        .select("session_id", "seq", DOCUMENT["content"].text().alias("text"))
    )
    latest_aggs = [
        expr(
            f"max_by({col_name}, seq) FILTER (WHERE {col_name} IS NOT NULL) AS recalled_{col_name}"
        )
        for col_name in context_cols
    ]
    history_context = (
        _with_mentions(user_messages, rules).groupBy("session_id").agg(*latest_aggs)
    )
    filled_questions = forward_fill(
        _with_mentions(questions, rules), "session_id", "turn", context_cols
    )
    resolved_exprs = [
        f"if(is_question, coalesce({col_name}, recalled_{col_name}, array()), array()) AS {col_name}"
        for col_name in context_cols
    ]
    return join_dimension(
        filled_questions, history_context, ["session_id"], "left"
    ).selectExpr(*questions.columns, *resolved_exprs, "unclear")


def _extract_distinct_matches(text: Column, pattern: str) -> Column:
    return array_distinct(regexp_extract_all(text, lit(pattern), 0))


def _with_mentions(messages: DataFrame, rules: Rules) -> DataFrame:
    """Extract topic and scope arrays from `text`. Null inherits the earlier value; an empty array clears it."""
    lower_text = col("said")
    topic_text = regexp_replace(lower_text, _ROLE_BEFORE_INN_PATTERN, "")
    topics = [
        when(topic_text.rlike(rf"(?U)\b(?:{pattern})\b"), topic)
        for topic, pattern in TOPIC_PATTERNS.items()
    ]
    region_numbers = _extract_distinct_matches(
        array_join(_extract_distinct_matches(lower_text, _REGION_LIST_PATTERN), " "),
        "[0-9]+",
    ).cast("array<int>")
    mentions = messages.withColumn(
        "said", lower(coalesce("text", lit("")))
    ).withColumns(
        {
            "topics": array_compact(array(*topics)),
            "numbers": region_numbers.cast(TEXT_LIST),
            "regions": array_intersect(
                region_numbers, sequence(lit(1), lit(rules.last_region))
            ).cast(TEXT_LIST),
            "codes": _extract_distinct_matches(lower_text, _KTRU_CODE_PATTERN),
            "inns": extract_digit_sequences(lower_text, INN_DIGITS),
            "tenders": extract_digit_sequences(lower_text, PURCHASE_NUMBER_DIGITS),
        }
    )
    mentions = mentions.withColumn(
        "unclear",
        array_except(
            concat(
                "numbers", _extract_distinct_matches(lower_text, _REFERENCE_PATTERN)
            ),
            concat(*SCOPE_COLUMNS),
        ),
    )

    def has_any(*array_cols: str) -> Column:
        return size(concat(*array_cols)) > 0

    def override_or_null(col_name: str, should_reset: Column) -> Column:
        return when(has_any(col_name) | should_reset, col(col_name))

    is_follow_up = lower_text.rlike(_FOLLOW_UP_PATTERN)
    has_entity_id = has_any("inns", "tenders")
    is_standalone = (
        (has_any("topics") & has_any(*SCOPE_COLUMNS) | has_entity_id)
        & ~is_follow_up
        & ~lower_text.rlike(_CONTEXT_REFERENCE_PATTERN)
    )
    resets_scope = is_standalone | lower_text.rlike(_RESET_SCOPE_PATTERN) & (
        is_follow_up | has_any("topics")
    )
    resets_entities = resets_scope | has_any(
        "topics", "inns", "tenders"
    ) & ~lower_text.rlike(_CONTEXT_REFERENCE_PATTERN)
    return mentions.withColumns(
        {
            # Exclude messages whose only scope is invalid: an answer that ignored it would appear to apply to it.
            "is_question": has_any(*SCOPE_COLUMNS)
            | (has_any("topics") | is_follow_up | lower_text.rlike(_ANY_REGION_PATTERN))
            & ~has_any("unclear"),
            "topics": override_or_null("topics", is_standalone),
            "regions": override_or_null(
                "regions", resets_scope | lower_text.rlike(_ANY_REGION_PATTERN)
            ),
            "codes": override_or_null("codes", resets_scope),
            "inns": override_or_null("inns", resets_entities),
            "tenders": override_or_null(
                "tenders",
                resets_entities
                | has_any(*SCOPE_COLUMNS)
                | lower_text.rlike(_ANY_REGION_PATTERN),
            ),
        }
    ).drop("said", "numbers")
