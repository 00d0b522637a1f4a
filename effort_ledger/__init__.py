"""Spark jobs that compare hours booked on tickets with the hours budgeted for them.

Timesheet workbooks deliver bookings, budget workbooks deliver budgets. The jobs validate
incoming files, clean ticket labels, maintain a month-partitioned bookings table and a
ticket table, apply budgets, and report spent against budgeted hours per ticket.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
