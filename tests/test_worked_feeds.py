"""Cleansing, facts, dimensions and reports on a few made-up contracts, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from arrears.operators import facts as FA
from arrears.operators import reconciliation as RC
from arrears.operators import reports as R
from arrears.operators import status as ST
from arrears.operators import tasks as TA
from arrears.operators.contacts import alternate_contacts
from arrears.operators.quality import validate_feeds
from arrears.plans import queries as Q
from arrears.sources.feeds import Feeds

AS_OF = dt.date(2024, 12, 31)
BANK, CARD = "COREBANK", "CORECARD"

# Made up for the test: people, contracts and payments, with typing errors as source systems have them.
FEEDS = {
    "branch_master": """branch_id,branch_code_clean,branch_name,city,region
1,HN01,Old Town,Hanoi,North
2,SG02,Harbour,Saigon,South
""",
    "branch_aliases": """raw_code,branch_code_clean
vma2,SG02
""",
    "collector_staff": """collector_staff_id,collector_code,collector_name,team,branch_code_raw,max_daily_cases,email,phone,is_active
1,C1,Chi,CALL,VMA2,40,,,1
""",
    "cb_customer": """customer_id,national_id,cif,full_name,phone,email,address
1, 001 ,F1,An,0901,a@example.test,Road 1
2,001,F2,An B,,,Road 2
3,,F3,No Id,0902,,
""",
    "cc_user": """cc_user_id,national_id,full_name,mobile_number,email_address,address
11,001,AN,0999,z@example.test,Street 9
12,002 ,Binh,0123,b@example.test,
13,002,Binh C,0456,,
14, ,Blank Id,,,
""",
    "cb_mortgage_loan": """mortgage_loan_id,customer_id,contract_no,product_code,branch_code_raw,total_outstanding,disbursed_amount,start_date_raw,term_months
100,1,L100,CAR, vma2 ,1000,5000,2023-01-01,12
101,3,L101,HOME,,200,5000,2023-01-01,12
102,2,L102,car,ZZ9,300,5000,2023-01-01,12
""",
    "cb_loan_schedule": """mortgage_loan_id,installment_no,installment_due_date_raw,installment_amount
100,1,05/11/2024,100
100,2,05/12/2024,100
100,3,soon,100
100,4,2035-01-01,100
101,1,2024-10-01,50
102,1,2024-10-01,50
999,1,2024-10-01,50
""",
    "cb_payment_transaction": """transaction_id,mortgage_loan_id,installment_no,payment_date_raw,payment_amount,channel
1,100,1,2024-11-03,60,ATM
1,100,1,2024-11-03,60,ATM
2,100,1,unknown,20,ATM
3,100,1,2024-11-01,,ATM
4,555,1,2024-11-03,5,ATM
5,100,2,,,ATM
6,,1,2024-11-03,7,ATM
""",
    "cc_card_account": """card_account_id,cc_user_id,account_no,card_type,product_type,issuing_branch_code_raw,current_balance,credit_limit,opened_date_raw
500,13,A500,VISA,GOLD,HN01,70,1000,2023-01-01
501,11,A501,VISA,,vma2,80,1000,2023-01-01
""",
    "cc_card_statement": """statement_id,card_account_id,statement_date_raw,payment_due_date_raw,minimum_amount_due,statement_balance
901,500,no date,2024-12-20,30,70
902,500,2024-09-01,2024-09-20,30,70
903,500,2024-10-01,2024-10-20,30,70
904,501,2024-10-01,2024-10-20,10,80
900,501,2024-10-01,2024-10-20,10,80
""",
    "cc_card_payment": """payment_id,statement_id,payment_date_raw,payment_amount
1,902,2024-09-15,30
""",
    "task_status_log": """change_id,snapshot_date,contract_no,collector_code,new_status,changed_at,received_at,note
1,2024-12-31,L100,C1,DONE,2024-12-31 10:00:00,2024-12-31 10:00:00,
1,2024-12-31,L100,C1,DONE,2024-12-31 10:00:00,2024-12-31 10:00:00,
""",
}


def day(month: int, number: int, year: int = 2024) -> dt.date:
    return dt.date(year, month, number)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("feeds")
    for name, text in FEEDS.items():
        (path / f"{name}.csv").write_text(text, encoding="utf-8")
    return str(path)


@pytest.fixture(scope="module")
def facts(spark, folder):
    return FA.unified_facts(Feeds(spark, folder), AS_OF)


def same(frame, expected):
    assert sorted(map(tuple, frame.collect()), key=repr) == sorted(expected, key=repr)


def test_branches(spark, folder):
    same(Q.canonicalize_branches(spark, folder), [
        (" vma2 ", "SG02", 2), ("vma2", "SG02", 2), ("VMA2", "VMA2", 1), ("ZZ9", "ZZ9", 1), ("HN01", "HN01", 1),
        (None, "HN01", 1)])


def test_every_payment_counts_in_its_total(spark, folder):
    same(Q.payment_totals(spark, folder), [
        (BANK, 100, 1, Decimal("140.00"), day(11, 3), 4), (BANK, 100, 2, None, None, 1),
        (BANK, 555, 1, Decimal("5.00"), day(11, 3), 1), (CARD, 902, None, Decimal("30.00"), day(9, 15), 1)])


def test_statements_are_numbered_by_date_then_id(spark, folder):
    same(Q.number_statements(spark, folder), [
        (902, 500, day(9, 1), 1), (903, 500, day(10, 1), 2), (901, 500, None, 3),
        (900, 501, day(10, 1), 1), (904, 501, day(10, 1), 2)])


def test_payments_meet_their_installments(spark, folder):
    same(Q.match_payments(spark, folder), [
        (BANK, 100, 1, day(11, 5), Decimal("140.00"), day(11, 3)), (BANK, 100, 2, day(12, 5), None, None),
        (BANK, 100, 3, None, None, None), (BANK, 100, 4, day(1, 1, 2035), None, None),
        (BANK, 101, 1, day(10, 1), None, None), (BANK, 102, 1, day(10, 1), None, None),
        (BANK, 999, 1, day(10, 1), None, None),
        (CARD, 902, 1, day(9, 20), Decimal("30.00"), day(9, 15)), (CARD, 903, 2, day(10, 20), None, None),
        (CARD, 901, 3, day(12, 20), None, None), (CARD, 900, 1, day(10, 20), None, None),
        (CARD, 904, 2, day(10, 20), None, None)])


def test_installments_get_contract_and_holder(spark, folder):
    same(Q.attach_contract_owner(spark, folder), [
        *[(BANK, 100, n, "L100", "CAR", " vma2 ", Decimal("1000.00"), "001") for n in (1, 2, 3, 4)],
        (BANK, 101, 1, "L101", "HOME", None, Decimal("200.00"), None),
        (BANK, 102, 1, "L102", "car", "ZZ9", Decimal("300.00"), "001"),
        (BANK, 999, 1, None, None, None, None, None),
        *[(CARD, ref, n, "A500", "VISA:GOLD", "HN01", Decimal("70.00"), "002") for ref, n in ((902, 1), (903, 2), (901, 3))],
        *[(CARD, ref, n, "A501", None, "vma2", Decimal("80.00"), "001") for ref, n in ((900, 1), (904, 2))]])


def test_keys_resolve_exactly(spark, folder):
    same(Q.resolve_keys(spark, folder), [
        *[(BANK, 100, n, "001", "CAR", 2) for n in (1, 2, 3, 4)],
        (BANK, 101, 1, None, "HOME", 1), (BANK, 102, 1, "001", None, 1), (BANK, 999, 1, None, None, 1),
        *[(CARD, ref, n, "002", "VISA:GOLD", 1) for ref, n in ((902, 1), (903, 2), (901, 3))],
        *[(CARD, ref, n, "001", None, 2) for ref, n in ((900, 1), (904, 2))]])


def test_rejected_rows_name_their_first_reason(spark, folder):
    same(Q.quarantine_rejected_facts(spark, folder), [
        (BANK, 100, 3, "L100", "001", "no_due_date"), (BANK, 100, 4, "L100", "001", "outside_calendar"),
        (BANK, 101, 1, "L101", None, "no_customer"), (BANK, 102, 1, "L102", "001", "no_product"),
        (BANK, 999, 1, None, None, "no_customer"),
        (CARD, 900, 1, "A501", "001", "no_product"), (CARD, 904, 2, "A501", "001", "no_product")])


def test_customers(spark, folder):
    same(Q.dedupe_customers(spark, folder), [
        (BANK, "001", 2, "An B", None), (CARD, "001", 11, "AN", "0999"), (CARD, "002", 13, "Binh C", "0456")])
    same(Q.dim_customer(spark, folder), [
        ("001", "An B", None, None, "Road 2", 1, 1, "F2", 11), ("002", "Binh C", "0456", None, None, 0, 1, None, 13)])
    same(Q.insert_if_absent(spark, folder), [("001", "stored", 2), ("002", "inserted", 12)])


def test_products(spark, folder):
    products = Q.dim_product(spark, folder)
    same(products.where("card_type is null").select("product_source", "product_code"),
         [(BANK, "HOME"), (BANK, "CAR"), (BANK, "BUSINESS")])
    same(products.where("card_type is not null"), [(CARD, "VISA:GOLD", "VISA GOLD", "VISA")])


def test_contract_features(facts):
    features = TA.contract_features(facts, AS_OF)
    same(TA.delinquent_contracts(features).select(
        "national_id", "contract_no", "due_date", "installment_no", "dpd_current", "amount_due_current",
        "total_outstanding", "product_source", "product_code", "branch_code_clean"), [
        ("001", "L100", day(12, 5), 2, 26, 100, 1000, BANK, "CAR", "SG02"),
        ("002", "A500", day(12, 20), 3, 11, 30, 70, CARD, "VISA:GOLD", "HN01")])
    same(TA.behavior_6m(features), [("001", "L100", 1, 26), ("002", "A500", 2, 72)])


def test_history_lists_the_latest_installments(spark, facts):
    tasks = spark.createDataFrame([("001", "L100"), ("002", "A500"), ("003", "none")], "national_id string, contract_no string")
    same(R.payment_history(tasks, facts, AS_OF, length=2), [
        ("001", "L100", 1, day(12, 5), 2, 100, 0, 26, "OVERDUE"), ("001", "L100", 2, day(11, 5), 1, 100, 140, 0, "PAID"),
        ("002", "A500", 1, day(12, 20), 3, 30, 0, 11, "OVERDUE"), ("002", "A500", 2, day(10, 20), 2, 30, 0, 72, "OVERDUE")])


def test_last_valid_status_change_wins(spark):
    tasks = spark.createDataFrame([("A", "PENDING"), ("B", "PENDING"), ("C", "DONE")], "contract_no string, task_status string")
    log = spark.createDataFrame([
        (1, AS_OF, "A", "IN_PROGRESS", dt.datetime(2024, 12, 31, 10)), (3, AS_OF, "A", "SKIPPED", dt.datetime(2024, 12, 31, 11)),
        (2, AS_OF, "A", "DONE", dt.datetime(2024, 12, 31, 11)), (4, AS_OF, "B", "done", dt.datetime(2024, 12, 31, 12)),
        (5, AS_OF, "B", None, dt.datetime(2024, 12, 31, 12)), (6, AS_OF, "B", " ", dt.datetime(2024, 12, 31, 12)),
        (7, day(12, 30), "B", "DONE", dt.datetime(2024, 12, 31, 12)), (8, AS_OF, "X", "DONE", dt.datetime(2024, 12, 31, 12))],
        "change_id long, snapshot_date date, contract_no string, new_status string, changed_at timestamp")
    same(ST.apply_status_updates(tasks, log, AS_OF).select("contract_no", "task_status", "last_change_id"),
         [("A", "SKIPPED", 3), ("B", "PENDING", None), ("C", "DONE", None)])
    same(ST.rejected_changes(ST.snapshot_changes(log, AS_OF)).select("change_id", "reason"),
         [(4, "unknown_status"), (5, "missing_status"), (6, "blank_status")])


def test_portfolio_reports(spark):
    tasks = spark.createDataFrame([
        ("001", "L1", BANK, "HN01", "1-30", 100, 5, 3, "C1"), ("001", "A1", CARD, "HN01", "1-30", 20, 9, 1, None),
        ("002", "L2", BANK, "SG02", "90+", 7, 95, 2, None)],
        "national_id string, contract_no string, product_source string, branch_code_clean string, dpd_bucket string, "
        "total_outstanding long, dpd_current int, priority_rank int, collector_code string")
    same(R.customer_exposure(tasks), [("001", 2, 1, 1, 120, 9, 1), ("002", 1, 1, 0, 7, 95, 2)])
    same(R.branch_portfolio_summary(tasks), [("HN01", "1-30", 2, 120, 1, 9), ("SG02", "90+", 1, 7, 0, 95)])


def test_pool_usage(spark):
    pools = spark.createDataFrame([("CALL", "HN01", 1, 2), ("FIELD", "SG02", 3, 45)],
                                  "team string, pool_branch string, n_collectors long, capacity long")
    tasks = spark.createDataFrame([("CALL", "HN01", False, "C1"), ("CALL", "HN01", True, "C1"), ("CALL", "HN01", True, None),
                                   ("FIELD", None, False, None)],
                                  "team string, pool_branch string, is_fallback boolean, collector_code string")
    same(R.pool_capacity_usage(tasks, pools), [
        ("CALL", "HN01", 1, 2, 3, 2, 2, 1), ("FIELD", "SG02", 3, 45, 0, 0, 0, 0), ("FIELD", None, 0, 0, 1, 0, 0, 1)])


def test_feed_quality_counts(spark, folder):
    found = validate_feeds(Feeds(spark, folder)).collect()
    assert len({(r.feed, r.column_name, r.check_name) for r in found}) == len(found)
    assert {(r.feed, r.column_name, r.check_name): r.n_rows for r in found if r.n_rows} == {
        ("cb_loan_schedule", "installment_due_date_raw", "unreadable_date"): 1,
        ("cb_payment_transaction", "payment_date_raw", "unreadable_date"): 1,
        ("cb_payment_transaction", "payment_date_raw", "missing_date"): 1,
        ("cc_card_statement", "statement_date_raw", "unreadable_date"): 1,
        ("cb_customer", "national_id", "missing_national_id"): 1, ("cc_user", "national_id", "missing_national_id"): 1,
        ("cb_mortgage_loan", "branch_code_raw", "unknown_branch"): 1, ("collector_staff", "branch_code_raw", "unknown_branch"): 1,
        ("cc_card_account", "issuing_branch_code_raw", "unknown_branch"): 1,
        ("cb_loan_schedule", "mortgage_loan_id", "orphan"): 1,
        ("cb_payment_transaction", "mortgage_loan_id,installment_no", "orphan"): 2,
        ("cb_payment_transaction", "*", "repeated_row"): 1, ("task_status_log", "*", "repeated_row"): 1}


def test_every_payment_is_accounted_for(spark, folder):
    feeds = Feeds(spark, folder)
    payments = RC.received_payments(feeds)
    outcomes = RC.installment_outcomes(payments, feeds)
    money = Decimal
    same(RC.payment_reconciliation(outcomes), [
        (BANK, "loaded", 4, money("80.00"), money("80.00")), (BANK, "repeated", 1, money("60.00"), money("60.00")),
        (BANK, "no_installment", 2, money("12.00"), money("0.00")), (CARD, "loaded", 1, money("30.00"), money("30.00"))])
    same(RC.unbooked_payments(payments, outcomes).select("source", "payment_id", "outcome"),
         [(BANK, 4, "no_installment"), (BANK, 6, "no_installment")])


def test_every_known_contact_is_listed(spark, folder):
    customers = spark.createDataFrame([("001",), ("002",), ("002",)], "national_id string")
    same(alternate_contacts(Feeds(spark, folder), customers).select(
        "national_id", "kind", "contact", "n_records", "in_loan", "in_card", "is_current"), [
        ("001", "phone", "0901", 1, True, False, False), ("001", "phone", "0999", 1, False, True, False),
        ("001", "email", "a@example.test", 1, True, False, False), ("001", "email", "z@example.test", 1, False, True, False),
        ("001", "address", "Road 1", 1, True, False, False), ("001", "address", "Road 2", 1, True, False, True),
        ("001", "address", "Street 9", 1, False, True, False), ("002", "phone", "0123", 1, False, True, False),
        ("002", "phone", "0456", 1, False, True, True), ("002", "email", "b@example.test", 1, False, True, False)])


def test_collection_cube_has_every_subtotal(spark):
    facts = spark.createDataFrame([
        ("HN01", BANK, "CAR", day(2, 1), 5, 100, 40), ("SG02", BANK, "CAR", day(5, 1), 0, 50, 0), ("HN01", CARD, "VISA:GOLD", day(2, 9), 0, 0, 0),
        ("HN01", BANK, "CAR", day(1, 1, 2025), 0, 9, 9)],
        "branch_code_clean string, product_source string, product_code string, due_date date, dpd int, amount_due long, amount_remaining long")
    branches = spark.createDataFrame([("HN01", "North"), ("SG02", "South")], "branch_code_clean string, region string")
    rows = {tuple(r)[:6]: tuple(r)[6:] for r in R.collection_cube(facts, branches, AS_OF).collect()}
    assert rows[(None,) * 6] == (3, 1, 150, 40, pytest.approx(1 - 40 / 150))
    assert rows["North", None, None, None, None, None] == (2, 1, 100, 40, pytest.approx(0.6))
    assert rows["North", "HN01", CARD, None, 2024, 1] == (1, 0, 0, 0, None)
    assert rows[None, None, BANK, "CAR", 2024, 2] == (1, 0, 50, 0, 1.0)
    # The finest level has one row per branch, product and quarter.
    assert sum(n for key, (n, *_) in rows.items() if key[0] and key[1] and key[3] and key[5]) == 3


def test_collector_reports(spark):
    tasks = spark.createDataFrame([
        ("C1", "Chi", "001", "L1", "DONE", 4, 1_500_000), ("C1", "Chi", "002", "L2", "SKIPPED", 2, 2_500_000),
        ("C1", "Chi", "003", "L3", "DONE", 2, 999), ("C2", "An", "004", "L4", "IN_PROGRESS", 11, 0), (None, None, "005", "L5", "DONE", 1, 7_400_000)],
        "collector_code string, collector_name string, national_id string, contract_no string, task_status string, priority_rank int, "
        "total_outstanding long").selectExpr("*", "'0' AS phone", "'x' AS customer_name", "1.0D AS risk_score", "'A' AS dpd_bucket",
                                             "'SMS' AS assigned_channel")
    assert [tuple(r) for r in R.collector_performance(tasks).collect()] == [
        ("C1", "Chi", 3, 2, 1, 0, 66), (None, None, 1, 1, 0, 0, 100), ("C2", "An", 1, 0, 0, 1, 0)]
    same(R.worklist_progress(tasks), [("C1", 2, 3, 66), ("C2", 0, 1, 0)])
    same(R.collector_worklist(tasks).select("collector_code", "position", "contract_no"),
         [("C1", 1, "L2"), ("C1", 2, "L3"), ("C1", 3, "L1"), ("C2", 1, "L4")])
    same(R.worklist_tiers(tasks), [("001", "L1", 4, "top10", 2), ("002", "L2", 2, "top3", 2), ("003", "L3", 2, "top3", 0),
                                   ("004", "L4", 11, None, 0), ("005", "L5", 1, "top3", 7)])
