"""Spark SQL expression builders.

They return SQL strings, so a projection over hundreds of columns takes one ``selectExpr`` call.
"""
