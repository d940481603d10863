"""Feed reading: declared types by column name, from Parquet or headed CSV."""

import os
import tempfile

from arrears.functions.text import ustrip_or_null
from arrears.sources.feeds import Feeds, customer_feeds

# Made-up customers for the test; columns deliberately out of order.
CB_CUSTOMER_CSV = """email,customer_id,full_name,phone,national_id,cif,address
a@example.test,101,Nguyễn Văn A,0901234567,  001000000101 ,CIF101,
,102,Trần Thị B,,001000000102,CIF102,12 Đường Số 1
b@example.test,103,LÊ C,0012,\t,CIF103,x
"""
CC_USER_CSV = """cc_user_id,national_id,full_name,mobile_number,email_address,address
301,001000000101,NGUYEN VAN A,0987654321,z@example.test,
302,,NO ID,0123,,
"""


def test_csv_feed_keeps_text_and_nulls(spark):
    folder = tempfile.mkdtemp(prefix="arrears-test-")
    with open(os.path.join(folder, "cb_customer.csv"), "w", encoding="utf-8") as f:
        f.write(CB_CUSTOMER_CSV)
    with open(os.path.join(folder, "cc_user.csv"), "w", encoding="utf-8") as f:
        f.write(CC_USER_CSV)
    feeds = Feeds(spark, folder)
    assert [f.name for f in feeds.cb_customer.schema.fields][:2] == ["customer_id", "national_id"]
    rows = {r.source_id: r for r in customer_feeds(feeds).collect()}
    assert rows[101].national_id == "001000000101"
    assert rows[101].phone == "0901234567"
    assert rows[103].phone == "0012"
    assert rows[103].national_id is None
    assert rows[102].phone is None and rows[102].email is None
    assert rows[301].phone == "0987654321"
    assert rows[302].national_id is None
    assert len(rows) == 5


def test_parquet_feed_types(spark, data_dir):
    feeds = Feeds(spark, os.path.join(data_dir, "sf0.001"))
    types = dict(feeds.cb_payment_transaction.dtypes)
    assert types["payment_amount"] == "decimal(20,2)"
    assert types["payment_date_raw"] == "string"
    stripped = feeds.cc_user.select(ustrip_or_null("national_id").alias("n")).where("n is not null")
    assert stripped.where("n rlike '^\\\\s|\\\\s$'").count() == 0
