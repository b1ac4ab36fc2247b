"""Test queries against hand-computed results on small synthetic datasets.

In the main dataset, customers 1 and 10 tie on spend and recency, customer 4 has no invoice date,
February to April have no sales, invoice 4 falls on a bin edge, and 31 January is the last day of
the backtest's training period. Product A was bought by customers 1, 2 and 10; B by 1 and 10;
C by 2; and D by 4.
"""

from datetime import date, datetime
from math import log, sqrt

import pytest

from tests.support import samples
from tests.support.comparison import collect_sorted_rows
from tests.support.samples import HEADER_LINE, make_delivery, line
from tests.support.together import run_cases
from tillsight.jobs.returns import analyze_returns
from tillsight.queries.index import QUERIES
from tillsight.schemas import SOURCE_COLUMNS

JAN, FEB, MAR, APR, MAY, JUN, JUL = (
    date(2023, month, day) for month, day in enumerate([31, 28, 31, 30, 31, 30, 31], 1)
)
MONDAY = datetime(2023, 10, 2)
TUESDAY = datetime(2023, 10, 3)
HALF, TWO = sqrt(1 / 2), sqrt(2)

ROWS = [
    ("1", "S1", "A", 2, "2023-01-10", "5", "1", "UK"),
    ("1", "S2", "B", 1, "2023-01-10", "10", "1.0", "UK"),
    ("2", "S1", "A", 4, "2023-01-31", "5", "2", "FR"),
    ("2", "S2", "C", 1, "2023-01-31", "10", "2", "FR"),
    ("3", "S1", "A", 2, "2023-05-01", "5", "10", "UK"),
    ("3", "S2", "B", 8, "2023-05-01", "10", "10", "UK"),
    (None, None, "D", 1, None, "5", "4", None),
    ("4", "S9", None, 1, "2023-05-01", "60", "1", "UK"),
    ("C5", "S1", "A", -1, "2023-05-02", "5", "2", "FR"),
    ("6", "S1", "A", 1, "2023-05-02", "5", None, "UK"),
    ("6", "S1", "A", 0, "2023-05-02", "5", "guest", "UK"),
    ("7", "S1", "A", 1, "2023-05-02", "0", "1", "UK"),
    ("7", "S1", "A", None, "2023-05-02", "5", "1", "UK"),
]
LINES = [line(**dict(zip(SOURCE_COLUMNS, row, strict=True))) for row in ROWS]
PRODUCT_REQUESTS = [(1, "A"), (1, "A"), (2, " a "), (4, "Z"), (5, None), (6, "")]
RECORDS = '\n1,S,"TWO\nLINES",1\n\n1,S,É,x\n1,S,A,1,,1,1,UK,ninth\n1'
INPUT_TABLES = {
    "invoice_lines": [*LINES, LINES[0] | {"loaded_at": datetime(2023, 7, 1)}],
    "product_requests": [
        *((request_id, MONDAY, item) for request_id, item in PRODUCT_REQUESTS),
        (3, TUESDAY, " a "),
    ],
    "export_files": [
        make_delivery(1, (HEADER_LINE + RECORDS).encode("latin-1")),
        make_delivery(2, b""),
        make_delivery(3, b"Bay\n1"),
        make_delivery(4, HEADER_LINE.encode()),
    ],
    "deployed_scaler": [("recency", 1, 2), ("frequency", 0, 1), ("monetary", 0, 1)],
    "deployed_centres": [(0, [0, 1, 60]), (1, [30, 1, 60])],
    "deployed_labels": [(0, "Regular"), (1, "At-Risk")],
}

# Maps "<query>" or "<query>: <filter condition>" to the expected rows in ascending order.
EXPECTED = {
    "csv_file_report": [
        (1, "1.csv", "ISO-8859-1", "ok", 4, 1, 1, 2),
        (2, "2.csv", "UTF-8", "empty", 0, 0, 0, 0),
        (3, "3.csv", "UTF-8", "bad_header", 0, 0, 0, 0),
        (4, "4.csv", "UTF-8", "ok", 0, 0, 0, 0),
    ],
    "column_profile: column_no IN (1, 6, 7)": [
        ("customer_id", 7, "string", 13, 1),
        ("invoice_no", 1, "string", 13, 1),
        ("unit_price", 6, "decimal(18,4)", 14, 0),
    ],
    "quality_report": [
        ("all_rows", 14),
        ("any_missing", 4),
        ("cancelled", 1),
        ("duplicate", 1),
        ("missing_customer", 1),
        ("non_positive_price", 1),
        ("non_positive_quantity", 2),
        ("unreadable_customer", 1),
    ],
    "cleaning_funnel": [
        (JUN, "bad_price", 1, 0),
        (JUN, "bad_quantity", 1, 0),
        (JUN, "cancelled", 1, -5),
        (JUN, "kept", 8, 205),
        (JUN, "no_customer", 2, 5),
        (JUL, "kept", 1, 10),
    ],
    "duplicate_lines": [
        ("1", "S1", "A", 2, datetime(2023, 1, 10), 5, "1", "UK", 2)
        + (datetime(2023, 6, 1), datetime(2023, 7, 1))
    ],
    "table_shapes": [
        ("clean", 9, 8),
        ("interactions", 4, 4),
        ("raw", 14, 8),
        ("similarity", 4, 4),
    ],
    "product_name_groups": [
        ("A", "A", 1, 1, 4),
        ("B", "B", 2, 1, 2),
        ("C", "B", 2, 1, 1),
        ("D", "D", 1, 0, 1),
    ],
    "country_sales": [("FR", 2, 1, 1, 30, 0.25), ("UK", 6, 3, 2, 180, 0.75)],
    "quantity_by_product": [
        ("A", 10, 4, 50),
        ("B", 9, 2, 90),
        ("C", 1, 1, 10),
        ("D", 1, 1, 5),
    ],
    "invoice_value_histogram: n_invoices > 0": [
        (0, 30, 32, 2),
        (15, 60, 62, 1),
        (29, 88, 90, 1),
    ],
    "product_monthly_demand: description != 'B'": [
        ("A", JAN, 8, 8, None),
        ("A", FEB, 0, 4, -8),
        ("A", MAR, 0, 8 / 3, 0),
        ("A", APR, 0, 0, 0),
        ("A", MAY, 2, 2 / 3, 2),
        ("C", JAN, 1, 1, None),
    ],
    "rfm_preview": [
        (1, "1", 1, 2, 90),
        (2, "10", 1, 1, 90),
        (3, "2", 91, 1, 30),
        (4, "4", None, 0, 5),
    ],
    "spend_deciles": [
        (1, 1, 90, 90, 90, 90 / 215, 90 / 215),
        (3, 1, 90, 90, 90, 90 / 215, 180 / 215),
        (6, 1, 30, 30, 30, 30 / 215, 210 / 215),
        (8, 1, 5, 5, 5, 5 / 215, 1.0),
    ],
    "net_customer_spend": [
        ("1", 90, 0, 90, 0),
        ("10", 90, 0, 90, 0),
        ("2", 30, 5, 25, 1),
        ("4", 5, 0, 5, 0),
    ],
    "cohort_retention": [
        (JAN, 0, 2, 1, 60),
        *((JAN, month_offset, 0, 0, 0) for month_offset in (1, 2, 3)),
        (JAN, 4, 1, 0.5, 60),
        (MAY, 0, 1, 1, 90),
    ],
    "log_rfm_features": [
        ("1", log(3), log(91), -HALF, TWO, HALF),
        ("10", log(2), log(91), -HALF, -HALF, HALF),
        ("2", log(2), log(31), TWO, -HALF, -TWO),
    ],
    "cap_rfm_outliers": [("1", 1, 1.98, 90), ("10", 1, 1, 90), ("2", 89.2, 1, 30)],
    "rfm_quintile_scores": [
        ("1", 2, 4, 2, "242"),
        ("10", 2, 1, 2, "212"),
        ("2", 1, 1, 1, "111"),
    ],
    "segment_monthly_revenue: month(month_end) IN (1, 2, 5)": [
        (JAN, "At-Risk", 30, 1, 0.5),
        (JAN, "Regular", 30, 1, 0.5),
        (FEB, "At-Risk", 0, 0, None),
        (FEB, "Regular", 0, 0, None),
        (MAY, "At-Risk", 0, 0, 0),
        (MAY, "Regular", 150, 2, 1),
    ],
    "segment_top_products": [
        ("At-Risk", 1, "A", 4, 1.6),
        ("At-Risk", 2, "C", 1, 4.0),
        ("Regular", 1, "B", 9, 4 / 3),
        ("Regular", 2, "A", 6, 0.8),
    ],
    "segment_migration": [
        (JAN, "New", "Regular", 2, 1),
        *((month, "Regular", "Regular", 2, 1) for month in (FEB, MAR, APR)),
        (MAY, "New", "Regular", 1, 1),
        (MAY, "Regular", "At-Risk", 1, 0.5),
        (MAY, "Regular", "Regular", 1, 0.5),
    ],
    "model_drift: month(month_end) = 2": [
        (FEB, "frequency", 2, 1, 0, 1, 0),
        (FEB, "monetary", 2, 30, 0, 30, 0),
        (FEB, "recency", 2, 11.5, 10.5, 5.25, 5.25),
    ],
    "similarity_grid: item = 'A'": [
        ("A", "A", 1, 1, 1),
        ("A", "B", 1, 2, 2 / sqrt(6)),
        ("A", "C", 1, 3, 1 / sqrt(3)),
        ("A", "D", 1, 4, 0),
    ],
    "unanswered_requests": [
        (" a ", 2, TUESDAY, "A", "misspelled"),
        ("Z", 1, MONDAY, None, "unknown"),
    ],
    "recommendation_exposure": [
        ("A", 1, 3, 0),
        ("B", 2, 3, 1),
        ("C", 3, 3, 1),
        ("D", 4, 3, 1),
    ],
    "jaccard_recommendations: item = 'B'": [
        ("B", 1, "A", 2 / 3, 1),
        ("B", 2, "C", 0, 2),
        ("B", 3, "D", 0, 3),
    ],
    "quantity_weighted_recommendations": [
        ("A", 1, "C", 4 / sqrt(24)),
        ("A", 2, "B", 18 / sqrt(24 * 65)),
        ("B", 1, "A", 18 / sqrt(24 * 65)),
        ("C", 1, "A", 4 / sqrt(24)),
    ],
    "segment_recommendations": [
        ("At-Risk", "A", 1, "C", 1),
        ("At-Risk", "C", 1, "A", 1),
        ("Regular", "A", 1, "B", 1),
        ("Regular", "B", 1, "A", 1),
    ],
    "customer_recommendations": [
        ("1", 1, "C", 0.57735, 1),
        ("10", 1, "C", 0.57735, 1),
        ("2", 1, "B", 0.816497, 1),
    ],
    "win_back_list": [("2", 1, 91, 30, "A", "B")],
    "product_families": [
        ("A", "A", 3, 2),
        ("B", "A", 3, 1),
        ("C", "A", 3, 1),
        ("D", "D", 1, 0),
    ],
    "recommendation_backtest: k = 1": [
        ("popular", 1, 2, 2, 1),
        ("similar", 1, 2, 2, 1),
    ],
}


def approx_rows(rows):
    return [
        tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
        for row in rows
    ]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dir = samples.write_data_dir(tmp_path_factory.mktemp("by-hand"), INPUT_TABLES)

    def run_query(case):
        query_name, _, condition = case.partition(": ")
        return collect_sorted_rows(
            QUERIES[query_name](spark, data_dir).filter(condition or "true")
        )

    return run_cases(request, run_query)


@pytest.fixture
def query(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](
        spark, samples.write_data_dir(tmp_path, tables)
    )


@pytest.mark.parametrize("case", EXPECTED, ids=lambda case: case.partition(":")[0])
def test_query_returns_expected_rows_on_main_dataset(results, case):
    assert results[case].result() == approx_rows(EXPECTED[case])


def test_line_is_flagged_as_outlier_only_above_threshold(query):
    normal_lines = [
        line(quantity=quantity, unit_price="1") for quantity in (1, 1, 1, 2)
    ]
    boundary_lines = [
        line(quantity=75, unit_price="10.0001"),
        line(quantity=76, unit_price="10"),
    ]
    singleton_lines = [
        line(description=product, quantity=9000) for product in ("ONCE", None)
    ]
    outliers = query(
        "unusual_lines", invoice_lines=normal_lines + boundary_lines + singleton_lines
    )
    flags = collect_sorted_rows(
        outliers, "quantity", "median_quantity", "odd_quantity", "odd_price"
    )
    assert flags == [(75, 1.5, False, True), (76, 1.5, True, False)]


def test_bought_together_requires_min_support_of_three_baskets(query):
    baskets = [("1", "1", "ABC"), ("1", "2", "ABBC"), ("2", "1", "AB"), ("2", "2", "A")]
    baskets += [("3", "1", ["D", None]), ("3", None, "AC")]
    rows = [
        line(customer_id=customer, invoice_no=invoice, description=product)
        for customer, invoice, products in baskets
        for product in products
    ]
    pairs = query("bought_together", invoice_lines=rows)
    assert collect_sorted_rows(pairs) == approx_rows([("A", "B", 3, 3 / 4, 1, 5 / 4)])


def test_similarity_threshold_is_inclusive(query):
    buyers = {
        "A": range(10),
        "B": range(7, 17),
        "C": range(15, 25),
        "D": range(4),
        None: range(9),
    }
    rows = [
        line(customer_id=str(i), description=product)
        for product in buyers
        for i in buyers[product]
    ]
    pairs = query("approx_similar_pairs", invoice_lines=rows)
    assert collect_sorted_rows(pairs) == approx_rows([("A", "B", 10, 10, 0.3)])


def test_cancellations_match_latest_prior_purchase_up_to_its_quantity(spark, output):
    purchases = [
        ("1", "MUG", 5, "01-01"),
        ("2", "MUG", 3, "02-01"),
        ("3", "LAMP", 4, "01-15"),
    ]
    cancellations = [("C1", "MUG", -1, "02-01"), *[("C2", "MUG", 2, "03-01")] * 3]
    cancellations += [("C3", "LAMP", -1, "01-14"), ("C4", None, -1, "03-01")]
    rows = [
        line(
            invoice_no=invoice,
            description=product,
            quantity=quantity,
            invoice_ts=f"2023-{day}",
        )
        for invoice, product, quantity, day in purchases + cancellations
    ]
    tables = analyze_returns(
        samples.make_dataframe(spark, "invoice_lines", rows), output
    )
    matches = tables.read("matched_cancellations")
    assert collect_sorted_rows(
        matches, "invoice_no", "purchase_quantity", "returned_value"
    ) == [
        ("C1", 5, 2.5),
        ("C2", 3, 0),
        ("C2", 3, 2.5),
        ("C2", 3, 5),
        ("C3", None, 0),
        ("C4", None, 0),
    ]
    assert collect_sorted_rows(tables.read("return_rates")) == [
        ("LAMP", 4, 0, 0),
        ("MUG", 8, 4, 0.5),
    ]
    assert collect_sorted_rows(tables.read("kept_features")) == [("101", 1, 2, 20)]


def test_price_elasticity_aggregates_by_week_starting_monday(query):
    weekly_sales = [
        ("2023-01-08 23:59", "1", 16),
        ("2023-01-09", "2", 4),
        ("2023-01-16", "4", 1),
    ]
    rows = [
        line(invoice_ts=ts, description=product, unit_price=price, quantity=quantity)
        for ts, weekly_price, units in weekly_sales
        for product, price, quantity in [
            ("A", weekly_price, units),
            ("B", "1", 20 - units),
            ("C", weekly_price, 5),
        ]
    ]
    assert collect_sorted_rows(
        query("price_elasticity", invoice_lines=rows)
    ) == approx_rows(
        [("A", 3, 1, 4, -2.0, 1.0), ("B", 3, 1, 1, None, None), ("C", 3, 1, 4, 0, 0)]
    )


def test_seven_day_conversion_window_excludes_start_and_includes_end(query):
    timestamps = [
        "10-02 00:00:00",
        "10-02 00:00:01",
        "10-09 00:00:00",
        "10-09 00:00:01",
    ]
    purchases = [
        line(
            customer_id=str(i),
            description="B",
            invoice_ts=f"2023-{ts}",
            loaded_at=TUESDAY,
        )
        for i, ts in enumerate(timestamps)
    ]
    rates = query(
        "recommendation_conversion",
        invoice_lines=[
            line(description="A"),
            line(description="B"),
            *purchases,
            purchases[1],
        ],
        product_requests=[
            (request_id, MONDAY, "A") for request_id in (0, 1, 1, 2, 3, 4, 5)
        ],
        request_customers=[(0, "0"), (1, "1.0"), (2, "002"), (3, "3"), (4, "guest")],
    )
    assert collect_sorted_rows(rates) == [("A", 1, "B", 6, 4, 2, 0.5)]


def test_stock_plan_period_excludes_start_and_includes_end(query):
    sales = {"01-04": 1, "01-04 00:01": 2, "02-01": 4, "02-01 00:01": 8, "03-01": 16}
    rows = [
        line(invoice_ts=f"2023-{ts}", quantity=quantity)
        for ts, quantity in sales.items()
    ]
    rows.append(line(description="NEW", invoice_ts="2023-02-20"))
    plan = query("stock_plan", invoice_lines=rows)
    assert collect_sorted_rows(plan, "description", "recent_units", "actual_units") == [
        ("MUG", 6, 24)
    ]
