"""Weights learned from outcomes, on counts and feeds made up for the test."""

import datetime as dt
import random

import pytest

from arrears import settings as S
from arrears.operators import calibration as CA
from arrears.sources.feeds import Feeds

DAYS = [dt.date(2024, 10, 31), dt.date(2024, 11, 30)]
COUNTS = f"{CA.DAY} date, " + ", ".join(f"{name} double" for name in CA.FEATURES) + ", n_late long, n_punctual long"


def share(rows, weights):
    """Rightly ordered pairs, one by one."""
    scored = [(round(sum(weights[w] * x for w, x in zip(S.WEIGHT_NAMES, row[1:6])), 2), *row[6:]) for row in rows]
    late = [(score, n) for score, n, _ in scored if n]
    punctual = [(score, n) for score, _, n in scored if n]
    right = sum(n * m * (1 if a > b else 0.5 if a == b else 0) for a, n in late for b, m in punctual)
    return right / (sum(n for _, n in late) * sum(m for _, m in punctual))


def test_learned_weights_order_more_pairs(spark):
    rng = random.Random(1)
    rows = []
    for _ in range(400):
        features = [rng.randint(0, 4) * 25.0, rng.randint(0, 100) * 1.0, rng.randint(1, 60) * 1.0, rng.choice([10.0, 30.0, 100.0]), 5.0]
        late = rng.random() < features[2] / 60  # only the current days past due tell who pays late
        rows.append((DAYS[0], *features, int(late), int(not late)))
    counts = spark.createDataFrame(rows, COUNTS)
    learned = CA.learn_weights(counts)
    assert all(w >= 0 for w in learned.values()) and any(learned.values())
    report = {r.period: r for r in CA.calibration_report(counts, learned, {"fit": DAYS[0], "test": DAYS[1]}).collect()}
    fit = report["fit"]
    assert (fit.n_tasks, fit.n_late) == (400, sum(r[6] for r in rows))
    assert fit.auc_default == pytest.approx(share(rows, S.DEFAULT_WEIGHTS))
    assert fit.auc_learned == pytest.approx(share(rows, learned))
    assert fit.auc_learned > fit.auc_default + 0.1
    assert tuple(report["test"])[6:] == (0, 0, None, None)


def test_without_pairs_the_defaults_stay(spark):
    counts = spark.createDataFrame([(DAYS[0], 1.0, 1.0, 1.0, 10.0, 5.0, 3, 0)], COUNTS)
    assert CA.learn_weights(counts) == S.DEFAULT_WEIGHTS
    assert CA.learn_weights(counts.limit(0)) == S.DEFAULT_WEIGHTS


# Made up for the test: four loans, each with an installment overdue at the end of October and one due in November.
FEEDS = {
    "branch_master": "branch_id,branch_code_clean,branch_name,city,region\n1,HN01,Old Town,Hanoi,North\n",
    "branch_aliases": "raw_code,branch_code_clean\n",
    "cb_customer": "customer_id,national_id,cif,full_name,phone,email,address\n" + "".join(f"{i},00{i},F{i},An,,,\n" for i in range(1, 5)),
    "cc_user": "cc_user_id,national_id,full_name,mobile_number,email_address,address\n",
    "cb_mortgage_loan": "mortgage_loan_id,customer_id,contract_no,product_code,branch_code_raw,total_outstanding,disbursed_amount,"
                        "start_date_raw,term_months\n" + "".join(f"{i},{i},L{i},CAR,HN01,1000,5000,2023-01-01,12\n" for i in range(1, 5)),
    "cb_loan_schedule": "mortgage_loan_id,installment_no,installment_due_date_raw,installment_amount\n" + "".join(
        f"{i},1,2024-10-0{i},100\n" + (f"{i},2,2024-11-10,100\n" if i < 4 else "") for i in range(1, 5)),
    # Loan 1 pays November late, loan 2 in time; loan 3 never does. Loan 2's October payment is not known in October.
    "cb_payment_transaction": "transaction_id,mortgage_loan_id,installment_no,payment_date_raw,payment_amount,channel\n"
                              "1,1,2,2024-11-20,100,ATM\n2,2,2,2024-11-09,100,ATM\n3,2,1,2024-11-09,100,ATM\n",
    "cc_card_account": "card_account_id,cc_user_id,account_no,card_type,product_type,issuing_branch_code_raw,current_balance,"
                       "credit_limit,opened_date_raw\n",
    "cc_card_statement": "statement_id,card_account_id,statement_date_raw,payment_due_date_raw,minimum_amount_due,statement_balance\n",
    "cc_card_payment": "payment_id,statement_id,payment_date_raw,payment_amount\n",
}


def test_outcomes_of_the_next_month(spark, tmp_path):
    for name, text in FEEDS.items():
        (tmp_path / f"{name}.csv").write_text(text, encoding="utf-8")
    rows = CA.outcome_counts(Feeds(spark, str(tmp_path)), DAYS[:1], dt.date(2024, 12, 31)).collect()
    # All four contracts are tasks, so scores are normalised over all; the one without a November installment is not judged.
    assert {(r.dpd, round(r.norm_max_dpd, 2), r.n_late, r.n_punctual) for r in rows} == {
        (30.0, 100.0, 1, 0), (29.0, 66.67, 0, 1), (28.0, 33.33, 1, 0)}
