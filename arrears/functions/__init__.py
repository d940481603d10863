"""Column expressions shared by the jobs: text cleaning, date parsing and the
business rules (days past due, statuses, buckets, bands, points, rounding).

Every function here returns a native Spark ``Column``, so the rules run inside
whole-stage code generation on the executors.
"""
