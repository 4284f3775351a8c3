"""Tests for the chat assistant. All chat IDs and messages are synthetic."""

import json

from tenderloom import Rules
from tenderloom.operators.assistant import HELP, TOO_MANY_REQUESTS
from tests.world import values

PAPER_KTRU_CODE = "17.12.14.110-00000001"
SELLER, BUYER = "0000000222", "000000000333"
OPEN = "0123456789012345678"
CLOSED = "0000000000000000007"


def land_questions(world, *questions):
    updates = [
        {"payload": {"message": {"chat": {"id": chat_id}, "text": text}}}
        for chat_id, text in questions
    ]
    world.land("chat_traffic", updates)


def get_reply_texts(answers_df):
    return [text for _, text in values(answers_df, "item_id", "text")]


def test_truncates_only_telegram_replies_and_partitions_by_source(world):
    payloads = [
        {"source": "telegram", "chatId": -(2**63), "output": "\U0001f600" * 4000},
        {"source": "telegram", "chatId": 0, "output": "", "text": "x" * 4001},
        {"source": "Telegram", "chatId": "5", "output": "x" * 4001},
    ]
    world.land(
        "chat_traffic",
        [{"direction": "reply", "payload": payload} for payload in payloads],
    )
    routed_df = world.run("route_replies")
    assert [row[1:] for row in values(routed_df)] == [
        ("telegram", str(-(2**63)), "\U0001f600" * 4000),
        ("telegram", None, "x" * 3997 + "..."),
        ("chat_ui", None, "x" * 4001),
    ]
    assert {path.split("/")[-2] for path in routed_df.inputFiles()} == {
        "source=telegram",
        "source=chat_ui",
    }


def test_answers_each_question_for_its_requested_scope(world):
    niches = [
        {
            "region_code": r,
            "total_contracts": r,
            "status": "verified",
            "winner_inn": f"{r:010}",
        }
        for r in (5, 7)
    ]
    world.land("target_niches", [*niches, {}])
    world.land(
        "supplier_candidates",
        [
            {"inn": "a", "ktru_code": PAPER_KTRU_CODE},
            {"inn": "b", "contracts_count": 9},
        ],
    )
    multi_code_contract = {
        "ktru": [PAPER_KTRU_CODE, "B"],
        "suppliers": [SELLER, SELLER],
        "price": 100_000,
        "purchase_number": CLOSED,
    }
    world.land(
        "contracts",
        [
            multi_code_contract | {"customer": BUYER},
            {"customer": "y", "price": 10_000, "region_code": 2},
        ],
    )
    checks = [
        {"dumping_pct": 10, "purchase_number": CLOSED},
        {"dumping_pct": 15},
        {"dumping_pct": 0, "max_price": 0},
    ]
    world.land("dumping_checks", checks)
    world.land("active_purchases", [{"purchase_number": OPEN, "region_code": 5}])
    world.land(
        "active_purchases",
        [{"purchase_number": CLOSED, "max_price": 1, "collecting_end": "2026-02-01"}],
    )
    contract_reply = "Stored contracts of any date: 1. The mean price is %d.00 RUB."
    niche_reply = "Stored niches: 1, of which 1 verified. The busiest is A in region 5 (verified), with 5 contracts."
    expected_replies = {
        "Сколько всего контрактов?": "All regions. Stored contracts of any date: 2. The mean price is 55000.00 RUB.",
        f"Сколько контрактов у поставщика {SELLER}?": f"All regions, INN {SELLER}. {contract_reply % 100_000}",
        "Цены в регионах 1 и 2": f"Region 1. {contract_reply % 100_000}\nRegion 2. {contract_reply % 10_000}",
        "Контракты по 44-ФЗ, регион 2": f"Not understood: 44-фз.\nRegion 2. {contract_reply % 10_000}",
        "НИШИ в 5\u00a0регионе": f"Region 5. {niche_reply}",
        "Нас 12 человек: ниши и скидки в регионах 05, 177?": "Not understood: 177.\n"
        f"Region 5. Dumping checks, kept by market: none.\nRegion 5. {niche_reply}",
        "В каких нишах лидирует 0000000005?": f"All regions, INN 0000000005. {niche_reply}",
        f"Suppliers of {PAPER_KTRU_CODE} in region 1": f"Region 1, code {PAPER_KTRU_CODE}. Suppliers in all stored contracts: 1. "
        f"The most active is {SELLER}, with 1 contracts.",
        "Кандидаты?": "All regions. Candidate suppliers, kept nationwide: 2. "
        "The most active is b, with 9 contracts.",
        "Кто главный заказчик?": "All regions. Customers in all stored contracts: 2. "
        f"The most active is {BUYER}, with 1 contracts.",
        "Оцени демпинг": "All regions. Dumping checks, kept by market: 2. The mean discount is 12.50%.",
        "Сколько закупок?": "All regions. Open tracked tenders: 1. The mean starting price is 100000.00 RUB.",
        f"Оцени поставщика {SELLER}": f"All regions, INN {SELLER}. As a supplier: 1 contracts for 100000.00 RUB in 1 "
        f"regions, 1 completed and 0 terminated; the main customer is {BUYER}.",
        f"Заказчик ИНН {BUYER}": f"All regions, INN {BUYER}. As a customer, in the price band and the last 12 months: "
        f"1 contracts for 100000.00 RUB with 1 suppliers, of whom {SELLER} has 100.0%.",
        f"Стоит ли участвовать в закупке {OPEN}?": f"Tender {OPEN}. It is tracked as new and starts at 100000.00 RUB; "
        "its deadline is unknown. Advice, from 1 niches: bid. Safe bids are 85000.00 to 95000.00 RUB. "
        "Its discount is not known.",
        f"Демпинг в №{CLOSED}?": f"Tender {CLOSED}. It is tracked as new and starts at 1.00 RUB; its deadline is "
        "2026-02-01. Bids are closed. Contracts signed: 1, for 100000.00 RUB. The checked discount is 10.0%.",
        "9"
        * 19: f"Tender {'9' * 19}. It is not tracked, so there is no advice. Its discount is not known.",
        f"Стоит ли участвовать в закупке {OPEN}9?": f"Not understood: {OPEN}9.",
        f"Ниши в регионах {', '.join(map(str, range(1, 40)))}": TOO_MANY_REQUESTS,
        "Где центральный офис?": HELP,
        None: HELP,
    }
    world.land("chat_questions", [{"text": text} for text in expected_replies])
    assert (
        dict(zip(expected_replies, get_reply_texts(world.run("answer_analyst_chat"))))
        == expected_replies
    )


def test_session_retains_topic_and_scope_and_answers_each_question_once(world):
    turns = [
        ("human", f"forgotten: {PAPER_KTRU_CODE}"),
        ("human", "niches in region 5"),
        ("ai", "prices in region 6"),
    ]
    world.land(
        "chat_history",
        [{"message": {"type": role, "content": text}} for role, text in turns],
    )
    run_overrides = {"rules": Rules(memory_messages=2)}

    def run_and_get_scopes():
        answers_df = world.run("answer_analyst_chat", run_overrides)
        return [
            tuple(map(" ".join, row[1:]))
            for row in values(answers_df, "item_id", "topics", "regions", "codes")
        ]

    land_questions(
        world,
        (1, "and now?"),
        (1, "region 7?"),
        (2, "region 8?"),
        (1, "thanks"),
        (1, f"what about {PAPER_KTRU_CODE}?"),
    )
    land_questions(
        world,
        (1, "and niches in all regions?"),
        (1, "discounts in region 3"),
        (1, "а всего?"),
    )
    assert run_and_get_scopes() == [
        ("niches", "5", ""),
        ("niches", "7", ""),
        ("", "8", ""),
        ("", "", ""),
        ("niches", "7", PAPER_KTRU_CODE),
        ("niches", "", PAPER_KTRU_CODE),
        ("discounts", "3", ""),
        ("discounts", "", ""),
    ]
    land_questions(world, (2, "tenders"))
    assert run_and_get_scopes() == [("tenders", "8", "")]
    assert run_and_get_scopes() == []

    history = values(
        world.store.read("chat_history").filter("session_id = 'tg_2'"), "seq", "message"
    )
    assert [json.loads(message)["type"] for _, message in history] == [
        "human",
        "ai",
        "human",
        "ai",
    ]
    assert len(set(values(world.store.read("chat_history"), "seq"))) == 3 + 2 * 9
