"""Generate random test tables with many ties, boundary values, nulls, duplicates and hot keys."""

import random
from datetime import date, timedelta
from typing import Any

from tests.world import NOW, DataEnvironment

# The last two codes sort differently by code point than by UTF-16 code unit.
CODES = [
    "34.11.00.010-00000001",
    "34.11.00.010-00000002",
    "40.12.00.1-7",
    " A",
    "A",
    "a",
    "",
    "B",
    "Ａ",
    "\U0001f600",
]
SUPPLIERS = ["0000199001", "1", "10", "2", " 2", "", "s", "S", "Ａ", "\U0001f600"] + [
    f"x{n}" for n in range(60)
]
REGIONS = [0, 1, 2, 3, 10, 77, 177]
PRICES = [
    None,
    0,
    -5,
    "0.01",
    "9999.99",
    10_000,
    200_000,
    "200000.01",
    600_000,
    "600000.01",
    "987654321012.35",
]
SUBJECTS = [
    None,
    "",
    "?!",
    "Поставка бумаги",
    ' с "кавычками",\nи строкой ',
    "\U0001f600" * 80,
]
DEADLINES = [None, "", "soon", "2026-02-30", "2026"]
DEADLINES += ["2026-03-01", "2026-03-01T02:59:59+03:00", "2026-03-05T10:00:00.5Z"]


def populate_messy_data(env: DataEnvironment, seed: int) -> None:
    """Write generated rows to every input table in `env`."""
    _MessyDataGenerator(seed).fill(env)


class _MessyDataGenerator(random.Random):
    def mostly(self, default: Any, *edge_cases: Any) -> Any:
        return default if self.random() < 0.8 else self.choice(edge_cases or [None])

    def entries(self, primary: str, alternatives: list[str]) -> list[str | None] | None:
        return self.mostly(
            [primary],
            None,
            [],
            [None],
            [None, primary],
            [primary, primary],
            [self.choice(alternatives), primary, None],
        )

    def tender(self) -> str:
        return self.choice(["P0", f"P{self.randrange(400)}", f"P{self.randrange(400)}"])

    def moment(self, lookback_days: int) -> Any:
        return NOW - timedelta(
            days=self.randrange(-3, lookback_days), seconds=self.choice([0, 0, 1])
        )

    def price(self) -> Any:
        return self.mostly(
            self.choice([75_000, "74999.99", "87750.50", 112_250, 199_999]), *PRICES
        )

    def contract(self, index: int) -> dict[str, Any]:
        region, code = (
            (77, CODES[0])
            if index % 3 == 0
            else (self.choice(REGIONS), self.choice(CODES))
        )
        market_rng = random.Random(f"{region} {code}")
        market_suppliers = market_rng.sample(
            SUPPLIERS, market_rng.choice([1, 2, 3, 6, 12, 12])
        ) + [SUPPLIERS[0]] * (region == 77)
        return {
            "reg_num": f"C{index}",
            "purchase_number": self.mostly(self.tender(), None, ""),
            "subject": self.choice(SUBJECTS),
            "price": self.price(),
            "stage": self.choice(["E", "E", "EC", "ET", "et", "", None]),
            "customer": self.mostly(f"c{region}", None, "", "c77"),
            "suppliers": self.entries(self.choice(market_suppliers), market_suppliers),
            "ktru": self.entries(code, CODES),
            "okpd2": self.entries(code[:12], ["3", "34.11", "34.12.00", ""]),
            "region_code": self.mostly(region, region, None),
            "published_at": self.mostly(
                self.moment(self.choice([90, 440])), None, "2025-03-01", "2025-12-01"
            ),
            "exe_end": self.mostly(date(2026, 2, 27) + timedelta(self.randrange(97))),
            "source": self.choice(
                [
                    None,
                    "{",
                    [],
                    {"method": 5, "funding": "x"},
                    {"Method": "x", "funding": {"advance_pct": "12.25"}},
                ]
                + [
                    {"method": "m", "funding": {"level": "", "advance_pct": pct}}
                    for pct in (-0.05, 9999.95, "1e1")
                ]
            ),
            "created_at": self.mostly(self.moment(400)),
        }

    def record(self) -> Any:
        fields = {
            "reg_num": self.mostly(
                f"C{self.randrange(1400, 1700)}",
                None,
                "",
                7,
                "R" * 50 + self.choice("ab"),
            ),
            "purchase_number": self.mostly(self.tender(), "", 12),
            "price": self.mostly(
                75_000, "75000.005", -0.005, "1e3", " 5", "", 10**18, True, [1]
            ),
            "currency_code": self.choice([None, "", "conventional units"]),
            "stage": self.choice(["E", "EC", None, "E" * 11]),
            "customer": self.mostly("c1", "", "1234567890123"),
            "suppliers": self.mostly(
                [self.choice(SUPPLIERS)], None, "s", [1, None], {}
            ),
            "ktru": self.mostly([self.choice(CODES)], "", []),
            "region": self.mostly(self.choice(REGIONS), "077", 1.0, 1.5, "1x", 2**31),
            "published_at": self.mostly("2026-01-31T23:30:00-01:00", *DEADLINES),
            "exe_end": self.choice(DEADLINES),
        }
        return self.mostly(
            {name: value for name, value in fields.items() if self.random() < 0.95},
            None,
            1,
            [],
            {},
        )

    def page(self) -> dict[str, Any]:
        return {
            "region_code": self.choice([1, 2, 100]),
            "month_start": self.choice(["2025-01-01", "2026-02-01", "2026-03-01"]),
            "page_skip": self.choice([0, 900, 1000]),
            "status_code": self.mostly(200, None, 500),
            "body": self.mostly(
                [self.record() for _ in range(self.choice([0, 7, 100, 101]))],
                None,
                " ",
                "null",
                "[{",
            ),
        }

    def notice(self, index: int) -> dict[str, Any]:
        polled_at = self.moment(20)
        return {
            "arrival_id": (index - 100) * 100_000,
            "polled_at": polled_at,
            "purchase_number": self.mostly(self.tender(), None, ""),
            "stage": self.mostly(1, 2, None),
            "published_at": self.mostly(self.moment(90)),
            "region": self.mostly(
                str(self.choice(REGIONS)), None, "x", " 077.5", "+1", "-1", "9" * 11
            ),
            "max_price": self.price(),
            "collecting_finished_at": self.mostly(
                (polled_at + timedelta(self.randrange(-1, 4))).isoformat(), *DEADLINES
            ),
            "ktru": self.entries(self.choice(CODES), CODES),
            "customers": self.entries(self.choice(["c1", ""]), ["c2"]),
            "object_info": self.choice(SUBJECTS),
        }

    def chat_item(self, item_id: int) -> dict[str, Any]:
        chat_id = self.choice([0, "0", "", None, -(2**63), "7"])
        text = self.choice([*SUBJECTS, "\U0001f600" * 4001])
        payload = {
            "message": {"chat": {"id": chat_id}, "text": text},
            "source": self.mostly("telegram", "Telegram", None),
            "chatId": chat_id,
            self.choice(["output", "text", "Text"]): text,
        }
        direction = self.choice(["update", "reply"])
        return {
            "item_id": item_id,
            "direction": direction,
            "payload": self.mostly(payload, None, "{", []),
        }

    def question(self, question_id: int, purchase_numbers: list[str]) -> dict[str, Any]:
        tags = [
            "#bid",
            "#SKIP",
            "#Reviewed",
            "#bidding",
            "#skipя",
            "#bid_",
            "##skip",
            "bid",
            "# bid",
        ]
        parts = self.choices(tags, k=2) + self.choices(
            purchase_numbers + ["1" * 18, purchase_numbers[0] + "0"], k=2
        )
        text = self.mostly(self.mostly(" ", "", "№", "\n").join(self.sample(parts, 4)))
        return {
            "question_id": question_id,
            "asked_at": self.moment(1),
            "session_id": f"s{question_id}",
            "text": text,
        }

    def fill(self, env: DataEnvironment) -> None:
        def shuffle_with_duplicates(rows: list[dict[str, Any]]) -> list[dict[str, Any]]:
            return self.sample(rows + rows[::5], len(rows) + len(rows[::5]))

        def sample_percentage() -> Any:
            return self.choice([None, "-0.1", 5, 15, 20, "25.0", "25.1", 70, "70.1"])

        markets = [
            {"region_code": region, "ktru_code": code}
            for region in REGIONS + [5]
            for code in CODES
        ]
        edge_case_prices = [0, "", None, -1, "0.004", 1_200, "100000.005", "n/a"]
        tables = {
            "contracts": [self.contract(index) for index in range(1500)],
            "contract_pages": [self.page() for _ in range(30)],
            "purchase_details": shuffle_with_duplicates(
                [
                    {
                        "purchase_number": f"P{index}",
                        "body": self.mostly(
                            {
                                "maxPrice": self.mostly(0, *edge_case_prices),
                                "max_price": self.mostly(100_000, *edge_case_prices),
                            },
                            None,
                            '{"max_price":',
                        ),
                    }
                    for index in range(300)
                ]
            ),
            "notices": shuffle_with_duplicates(
                [self.notice(index) for index in range(900)]
            ),
            "chat_traffic": shuffle_with_duplicates(
                [self.chat_item(index) for index in range(150)]
            ),
            "contract_stats": [
                {
                    "region_code": market["region_code"],
                    "classifier_type": self.mostly("ktru", "okpd2"),
                    "classifier_code": market["ktru_code"],
                    "period_month": month,
                    "contracts_count": self.choice([1, 2]),
                    "total_sum": self.price(),
                    "avg_price": self.price(),
                    "stddev_price": self.choice([None, 0, "0.01", 25_000]),
                    "refreshed_at": self.mostly("2026-02-01"),
                }
                for month in ("2025-10-01", "2026-01-01", "2026-02-01")
                for market in self.sample(markets, 40)
            ],
            "target_niches": [
                market
                | {
                    "status": self.choice(
                        [
                            "pending",
                            "pending",
                            "pending",
                            "verified",
                            "verified",
                            "toxic",
                            "risky",
                        ]
                    ),
                    "competition_ratio": self.choice([None, 3, 9, 10]),
                    "winner_concentration": sample_percentage(),
                    "avg_dumping": self.choice([None, sample_percentage()]),
                }
                for market in self.sample(markets, 60)
            ],
            "dumping_checks": [
                self.mostly(
                    self.choice(markets), {"region_code": None}, {"ktru_code": None}
                )
                | {
                    "purchase_number": f"P{index}",
                    "max_price": self.mostly(1, 0, None),
                    "dumping_pct": sample_percentage(),
                }
                for index in range(1, 400, 4)
            ],
            "supplier_candidates": [
                {
                    "inn": inn,
                    "ktru_code": code,
                    "contracts_count": self.choice([2, 3]),
                    "total_volume": self.choice([None, 12_500, -1_500, "499.99"]),
                    "is_likely_producer": self.choice([None, True, False]),
                }
                for code in CODES[:-2]
                for inn in self.sample(SUPPLIERS, 12)
            ],
            "active_purchases": [
                {
                    "purchase_number": f"P{index}" if index > 1 else "",
                    "region_code": self.mostly(self.choice(REGIONS)),
                    "ktru_codes": self.entries(self.choice(CODES), CODES),
                    "max_price": self.price(),
                    "subject": self.choice(SUBJECTS),
                    "collecting_end": self.mostly(self.moment(3)),
                    "first_seen_at": self.mostly(
                        NOW - timedelta(minutes=self.choice([0, 34, 35, 36]))
                    ),
                    "status": self.choice(["new", "new", "alerted", None]),
                }
                for index in range(1, 400, 3)
            ],
            "alert_log": [
                {
                    "purchase_number": self.mostly(self.tender(), None, ""),
                    "collecting_end": self.choice(DEADLINES),
                    "supplier_inn": self.mostly(self.choice(SUPPLIERS)),
                }
                for _ in range(200)
            ],
            "chat_history": [
                {
                    "seq": n,
                    "session_id": self.choice(
                        ["", "chat_ui_default", "tg_7", f"TG_{n % 9}"]
                    ),
                    "message": [n],
                }
                for n in self.sample(range(-100, 900), 200)
            ],
        }
        purchase_numbers = [f"{n:019}" for n in range(12)]
        tables["active_purchases"] += [
            {"purchase_number": n, "status": self.mostly("alerted")}
            for n in purchase_numbers[:9]
        ]
        tables["chat_questions"] = shuffle_with_duplicates(
            [self.question(index, purchase_numbers) for index in range(80)]
        )
        tables["supplier_reviews"] = [
            {
                "inn": self.mostly(self.choice(SUPPLIERS), None, "unknown"),
                "is_producer": self.choice([None, True, False]),
                "reviewed_at": self.moment(5),
            }
            for _ in range(120)
        ]
        for table, rows in tables.items():
            env.land(table, rows[::2])
            env.land(table, rows[1::2])
