"""Input tables for the tests. All symbols, prices and malformed values are synthetic."""

import math
import random
from datetime import date, datetime, timedelta

from strikewise.domain import FEATURES, INDICATORS, OUTLOOKS, STRATEGIES
from strikewise.operators.quotes import QUOTE_FIELDS, SHARED_FIELDS, SIDE_FIELDS
from strikewise.operators.scorecard import METRIC_COLUMNS, metric_name
from strikewise.sources.vendor import MACRO

NOON = datetime(2024, 1, 1, 12)

WORKED_CHAIN_CSV = """\
2021-12-01,2021-12-31,30,100,90,12,0.5,10,1,0.5,4
2021-12-01,2021-12-31,30,100,94,16,0.25,20,2,0.25,
2021-12-01,2021-12-31,30,100,106,2,,30,8,0.25,6
2021-12-01,2021-12-31,30,100,120,1,0.25,40,9,0.75,0
2021-12-01,2021-12-30,29,100,100,3,9,50,3,9,50
2021-12-31,2022-01-31,31,110,110,3,0.5,8,3,0.5,2
2021-12-31,2022-01-31,31,110,120,,0.25,2,11,0.25,2
2022-01-03,2022-02-04,32,100,90,11,0.75,6,1,0.75,2
2022-01-03,2022-02-04,32,100,100,5,0.5,4,3,0.25,8
2022-01-03,2022-03-04,60,100,90,12,0.25,2,2,0.25,2
2022-01-03,2022-03-04,60,100,100,4,0.25,,4,0.25,
2022-01-03,2022-03-04,60,100,110,1,0.25,4,11,0.25,4
"""


def make_quote(quote_id: int, **overrides) -> dict:
    """Build a default at-the-money quote with optional field overrides."""
    return {
        "quote_id": quote_id,
        "symbol": "ACME",
        "quote_date": "2021-12-01",
        "expire_date": "2021-12-31",
        "dte": 30.0,
        "underlying_last": 100.0,
        "strike": 100.0,
        **dict.fromkeys(SIDE_FIELDS, "1"),
        "loaded_at": NOON,
        **overrides,
    }


def close(day: str, price: float | None, symbol: str = "ACME") -> dict:
    return {
        "symbol": symbol,
        "price_date": date.fromisoformat(day),
        "close_price": price,
    }


def make_indicators(day: str, value: float, **overrides) -> dict:
    return {
        "macro_date": date.fromisoformat(day),
        **dict.fromkeys(INDICATORS, value),
        **overrides,
    }


def make_request(
    request_id: int, day: str = "2021-12-01", horizon: float = 45.0, **overrides
) -> dict:
    return {
        "request_id": request_id,
        "symbol": "ACME",
        "request_date": date.fromisoformat(day),
        "outlook": "Large positive",
        "volatility": "High",
        "horizon_days": horizon,
        "submitted_at": NOON + timedelta(hours=request_id),
        **overrides,
    }


def node(
    strategy: str,
    node_no: int,
    feature=None,
    threshold=None,
    shares=(None,) * 3,
    tree_no=0,
):
    return {
        "strategy": strategy,
        "tree_no": tree_no,
        "node_no": node_no,
        "feature": feature,
        "threshold": threshold,
        **dict(zip(("leaf_itm", "leaf_atm", "leaf_otm"), shares, strict=True)),
    }


def make_delivery(
    file_id: int, feed: str, csv_text: str | None, symbol="ACME", hour: int = 0
) -> dict:
    return {
        "file_id": file_id,
        "feed": feed,
        "symbol": symbol,
        "file_name": f"{feed}.csv",
        "received_at": NOON + timedelta(hours=hour),
        "csv_text": csv_text,
    }


def build_worked_example() -> dict[str, list[dict]]:
    """Build a twelve-quote dataset whose expected results were calculated by hand."""
    chain = []
    for quote_id, line in enumerate(WORKED_CHAIN_CSV.splitlines(), 1):
        fields = dict(zip(QUOTE_FIELDS, line.split(","), strict=True))
        fields |= {name: float(fields[name]) for name in SHARED_FIELDS}
        chain.append(make_quote(quote_id, **fields))
    return {
        "option_chain": chain,
        "underlying_prices": [
            close("2021-12-31", 999.0),
            close("2022-01-31", 100.0),
            close("2022-02-04", 104.0),
        ],
        "macro_daily": [
            make_indicators("2021-12-01", 1.0),
            make_indicators("2021-12-31", 2.0, gdp=None),
            make_indicators("2022-01-02", 9.0),
        ],
        "requests": [
            make_request(1, "2021-11-01", 45.0),
            make_request(2, "2021-12-31", 5.0),
            make_request(3, "2022-01-01", 46.0),
            make_request(4, "2022-01-01", 47.0),
            make_request(5, "2022-01-04", 45.0),
            make_request(6, "2021-12-01", 0.0),
        ],
        "forest_nodes": [
            node("long_call", 1, "dte", 45.0),
            node("long_call", 2, shares=(1.0, 0.0, 0.0)),
            node("long_call", 3, shares=(0.0, 1.0, 0.0)),
        ],
    }


EDGE_CASE_SYMBOLS = (
    "",
    " hot ",
    'a,\0"b"\\',
    "two\nlines\r\n\r",
    "#1",
    "\ufeffÄ上昇😀",
)
EDGE_CASE_DATES = (
    None,
    "",
    " ",
    "n/a",
    "2021-02-30",
    "2021-3-1",
    "2021-12-31\n",
    "0000-01-01",
)
EDGE_CASE_NUMBERS = (
    *(
        None,
        "",
        "  ",
        "nan",
        "inf",
        "1,204",
        "1d",
        "0x1p3",
        "1_0",
        "\t1",
        "1\n",
        ".",
        "1e",
        "٣",
    ),
    *("1e999", "0", "-0.0", "-40", "+.5", "2.", " 1.5E1 "),
)
EDGE_CASE_DOUBLES = (None, math.nan, math.inf, -math.inf, 0.0, -8.0)
STRIKES = (88.0, 94.0, 100.0, 106.0, 112.0)
DAYS = tuple(date(2021, 12, 31) + timedelta(days=15 * step) for step in range(-8, 8))


def generate_dirty_market() -> dict[str, list[dict]]:
    """Generate all eight tables, skewed to one symbol, with all the bad data jobs must handle."""
    rng = random.Random(7)
    chain = _generate_dirty_chain(rng)
    tables = {
        "option_chain": chain,
        "underlying_prices": _add_duplicates(rng, _generate_dirty_prices(rng)),
        "macro_daily": _add_duplicates(rng, _generate_dirty_macro(rng)),
        "requests": _add_duplicates(rng, _generate_dirty_requests(rng)),
        "vendor_files": _generate_dirty_files(rng, chain),
        "forest_nodes": _generate_dirty_forests(rng),
        "run_metrics": _add_duplicates(rng, _generate_dirty_metrics(rng)),
    }
    tables["live_requests"] = [
        row
        | {"submitted_at": datetime(2021, 12, 20) + timedelta(days=row["request_id"])}
        for row in tables["requests"]
    ]
    return tables


def _maybe_edge_case(rng, default, edge_cases, rate=0.06):
    return rng.choice(edge_cases) if rng.random() < rate else default


def _maybe_edge_case_double(rng, value):
    return _maybe_edge_case(rng, float(value), EDGE_CASE_DOUBLES)


def _add_duplicates(rng, rows):
    return rng.sample(rows + rows[::5], k=len(rows) + len(rows[::5]))


def _random_symbol(rng):
    return _maybe_edge_case(rng, "HOT", EDGE_CASE_SYMBOLS, rate=0.6)


def _generate_dirty_chain(rng):
    chain = []
    for quote_id in rng.sample(range(-100, 100_000), k=2000):
        day = rng.choice(DAYS)
        tenor = rng.choice((15, 30, 45, 90, 195))
        side_fields = {}
        for side in "cp":
            side_fields[f"{side}_last"] = f" {rng.randrange(30) / 2}"
            side_fields[f"{side}_iv"] = f" {rng.randrange(1, 9) / 8}"
            side_fields[f"{side}_volume"] = f" {rng.randrange(12)}"
        dte = _maybe_edge_case(
            rng, float(tenor), (tenor - 0.04, tenor + 0.5, *EDGE_CASE_DOUBLES)
        )
        chain.append(
            make_quote(
                quote_id,
                symbol=_random_symbol(rng),
                quote_date=_maybe_edge_case(
                    rng, f" {day}", (*EDGE_CASE_DATES, f"{day}  ")
                ),
                expire_date=_maybe_edge_case(
                    rng, f" {day + timedelta(tenor)}", EDGE_CASE_DATES
                ),
                dte=dte,
                underlying_last=_maybe_edge_case(
                    rng, 100.0, (104.0, None, None, *EDGE_CASE_DOUBLES), 0.3
                ),
                strike=_maybe_edge_case_double(rng, rng.choice(STRIKES)),
                loaded_at=datetime(day.year, day.month, day.day, 22)
                + timedelta(_maybe_edge_case(rng, 0, (1, 70, 300), rate=0.2)),
                **{
                    name: _maybe_edge_case(rng, text, EDGE_CASE_NUMBERS)
                    for name, text in side_fields.items()
                },
            )
        )
    return chain + [
        make_quote(100_001, symbol="TEST_ONLY", quote_date=str(DAYS[-1])),
        make_quote(100_002, symbol="PUTS_ONLY", quote_date=str(DAYS[5]), c_volume="0"),
        make_quote(
            100_003,
            symbol="CALLS_ONLY",
            quote_date=str(DAYS[5]),
            p_volume="",
            c_iv=None,
        ),
        make_quote(
            100_004,
            symbol="FAR",
            quote_date="2031-05-05",
            expire_date="9999-12-31",
            dte=1e12,
        ),
        make_quote(
            100_005, symbol="FAR", quote_date="1500-01-01", expire_date="0001-01-01"
        ),
    ]


def _generate_dirty_prices(rng):
    days = [DAYS[0] + timedelta(days=15 * step) for step in range(26)]
    return [
        close(str(day), _maybe_edge_case_double(rng, rng.randrange(90, 111)), symbol)
        for symbol in ("HOT", "NO_QUOTES", *EDGE_CASE_SYMBOLS[:-1])
        for day in rng.sample(days, k=20)
    ]


def _generate_dirty_macro(rng):
    def random_indicators():
        return {
            name: _maybe_edge_case_double(rng, rng.randrange(9)) for name in INDICATORS
        }

    days = [*DAYS[1:4], *DAYS[5:9], *DAYS[11:], DAYS[8] + timedelta(1)]
    return [make_indicators(str(day), 0.0, **random_indicators()) for day in days]


def _generate_dirty_requests(rng):
    symbols = (None, "hot", "PUTS_ONLY", "CALLS_ONLY", "CALLS_ONLY", "FAR")
    days = (
        None,
        date(2020, 1, 1),
        date(2020, 1, 2),
        date(2022, 12, 30),
        date(2022, 12, 31),
    )
    horizons = (37.5, 67.5, 1e300, -1e300, *EDGE_CASE_DOUBLES)
    return [
        make_request(
            request_id,
            symbol=_maybe_edge_case(rng, _random_symbol(rng), symbols, rate=0.2),
            request_date=_maybe_edge_case(
                rng, DAYS[0] + timedelta(rng.randrange(-20, 240)), days
            ),
            outlook=_maybe_edge_case(
                rng, rng.choice(OUTLOOKS), (None, "large positive", "Large\xa0")
            ),
            volatility=_maybe_edge_case(
                rng, rng.choice(("High", "Low")), (None, "High ", "LOW")
            ),
            horizon_days=_maybe_edge_case(
                rng, float(rng.randrange(1, 220)), horizons, rate=0.2
            ),
        )
        for request_id in range(500)
    ]


def _generate_dirty_files(rng, chain):
    def to_dirty_csv(rows, header_format="{}"):
        columns = rng.sample(list(rows[0]), k=len(rows[0]))
        lines = [",".join(map(header_format.format, [*columns, columns[0], "Extra"]))]
        for row in rows:
            line = ",".join([*(str(row[name]) for name in columns), "7", ""])
            lines.append(
                _maybe_edge_case(
                    rng, line, ("", " ", "# note", lines[0], line[:9]), rate=0.15
                )
            )
        line_ending = rng.choice(("\n", "\r\n"))
        return (
            rng.choice(("", "\ufeff"))
            + line_ending.join(lines)
            + rng.choice(("", line_ending, "\r"))
        )

    def random_number():
        return _maybe_edge_case(
            rng, rng.randrange(90, 111), EDGE_CASE_NUMBERS, rate=0.2
        )

    def random_date():
        return _maybe_edge_case(
            rng, DAYS[0] + timedelta(15 * rng.randrange(30)), EDGE_CASE_DATES
        )

    files = [
        ("chain", None),
        ("prices", ""),
        ("prices", "Date,Close"),
        ("macro", "Error 503"),
    ]
    files += [
        ("prices", "\nDate,Close"),
        ("prices", "Date,close\n"),
        ("rates", "Date,Close\n1,2"),
    ]
    for _ in range(12):
        restated = rng.sample(chain, 30)
        quotes = [
            {name.upper(): row[name] for name in QUOTE_FIELDS} for row in restated
        ]
        prices = [
            {"Date": random_date(), "Close": random_number(), "Adj Close": 1}
            for _ in range(20)
        ]
        macro = [
            {name: random_number() for name in MACRO.headers.values()}
            | {"Date": random_date()}
        ] * 2
        files += [
            ("chain", to_dirty_csv(quotes, " [{}]")),
            ("prices", to_dirty_csv(prices)),
        ]
        files += [("macro", to_dirty_csv(macro))]
    return [
        make_delivery(
            file_id,
            feed,
            text,
            _maybe_edge_case(rng, _random_symbol(rng), [None], 0.1),
            rng.randrange(3),
        )
        for file_id, (feed, text) in enumerate(files + files[-6:])
    ]


def _generate_dirty_forests(rng):
    thresholds = {"dte": (30.0, 60.0), "iv_flag": (0.5,), "underlying_last": (100.0,)}
    nodes = []
    for strategy in STRATEGIES:
        for tree_no in range(3):
            for node_no in range(1, 16):
                if node_no < 8:
                    feature = rng.choice(("dte", "iv_flag", "iv_flag", *FEATURES))
                    threshold = _maybe_edge_case_double(
                        rng, rng.choice(thresholds.get(feature, (4.0,)))
                    )
                    feature = _maybe_edge_case(rng, feature, (None, "DTE"))
                    nodes.append(
                        node(strategy, node_no, feature, threshold, tree_no=tree_no)
                    )
                elif rng.random() < 0.7:
                    shares = [
                        _maybe_edge_case_double(rng, rng.randrange(5) / 4)
                        for _ in range(3)
                    ]
                    nodes.append(
                        node(strategy, node_no, shares=shares, tree_no=tree_no)
                    )
    orphan_nodes = [
        node("long_put", orphan_no, "dte", 1.0, tree_no=9)
        for orphan_no in (-1, 0, 2, 2**63 - 1)
    ]
    return [*nodes, *orphan_nodes, node("Long_call", 1, shares=(1.0, 0.0, 0.0))]


def _generate_dirty_metrics(rng):
    names = [
        metric_name(metric, strategy)
        for metric in METRIC_COLUMNS
        for strategy in STRATEGIES
    ]
    edge_cases = (1.0, 0.05, 1e-9, -1e-9, 2e21, 1e-320, *EDGE_CASE_DOUBLES)
    rows = [
        {
            "run_id": rng.randrange(12),
            "metric": _maybe_edge_case(
                rng, rng.choice(names), ("loss", "Random_longcall")
            ),
            "metric_value": _maybe_edge_case(rng, rng.random(), edge_cases, rate=0.4),
            "logged_at": NOON + timedelta(rng.randrange(2)),
        }
        for _ in range(400)
    ]
    return [
        *rows,
        {"run_id": 99, "metric": "loss", "metric_value": 0.5, "logged_at": NOON},
    ]
