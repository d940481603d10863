"""arrears: a Spark-native debt-collection warehouse and daily task mart.

The package turns the raw feeds of a loan system and a card system into a
star-schema warehouse (dimensions plus an installment fact with days past
due), builds a daily collection task table (channel, risk score, global
priority rank and a capacity-limited collector per delinquent contract), and
serves portfolio reports, worklists, status updates and what-if re-scoring on
top of it. Every step is a DataFrame transformation that Spark plans and runs
in parallel; nothing is collected to the driver.
"""

__version__ = "0.1.0"
