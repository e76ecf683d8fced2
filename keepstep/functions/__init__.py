"""Scalar functions.

Most take and return Spark SQL expression strings, so one definition works in `selectExpr`, `where` and
the SQL functions in `keepstep.functions.catalog`. All are independent of the session time zone.
"""
