"""Payslip processing from creation to payment, and reports on pay and leave.

Stored payslip and staff rows are deduplicated by key, keeping the row that sorts first.
"""
