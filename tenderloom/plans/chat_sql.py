"""DuckDB reference queries for the chat plans."""

from tenderloom.plans.common_sql import parse_json

_ITEMS = f"(SELECT DISTINCT item_id, direction, {parse_json('payload')} AS item FROM chat_traffic)"

MESSAGES_WITH_SESSION = """(
    SELECT * REPLACE (CASE WHEN session_id = '' THEN 'chat_ui_default' ELSE session_id END AS session_id)
    FROM chat_history
)"""


def _chat_id(json_path: str) -> str:
    return f"""CASE WHEN CAST(item -> '$.{json_path}' AS TEXT) NOT IN ('0', '""') THEN item ->> '$.{json_path}' END"""


NORMALIZE_MESSAGES = f"""
SELECT item_id, 'tg_' || chat_id AS session_id, 'telegram' AS source, chat_id,
       coalesce(item ->> '$.message.text', '') AS text
FROM (SELECT *, coalesce({_chat_id("message.chat.id")}, 'unknown') AS chat_id FROM {_ITEMS} WHERE direction = 'update')
"""

ROUTE_REPLIES = f"""
SELECT item_id, CASE WHEN is_messenger THEN 'telegram' ELSE 'chat_ui' END AS source,
       CASE WHEN is_messenger THEN {_chat_id("chatId")} END AS chat_id,
       CASE WHEN is_messenger AND length(answer) > 4000 THEN left(answer, 3997) || '...' ELSE answer END AS text
FROM (
    SELECT *, (item ->> '$.source') = 'telegram' AS is_messenger,
           coalesce(nullif(item ->> '$.output', ''), nullif(item ->> '$.text', ''), 'No answer') AS answer
    FROM {_ITEMS} WHERE direction = 'reply'
)
"""

SESSION_CONTEXT = f"""
SELECT seq, session_id, CAST(row_number() OVER (PARTITION BY session_id ORDER BY seq) AS INT) AS place,
       message, created_at
FROM (FROM {MESSAGES_WITH_SESSION} QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY seq DESC) <= 20)
"""
