"""Status categories and predicates for runs and activity attempts."""

from pyspark.sql import Column

from runlens.functions.text import is_one_of

SUCCESS_STATUSES = ("Succeeded",)
FAILED = ("Failed", "Error")
UNFINISHED_STATUSES = ("Queued", "InProgress")
FINISHED_STATUSES = (*SUCCESS_STATUSES, *FAILED, "Cancelled")


def is_success(status: Column | str = "status") -> Column:
    return is_one_of(status, SUCCESS_STATUSES)


def is_failure(status: Column | str = "status") -> Column:
    return is_one_of(status, FAILED)


def is_unfinished(status: Column | str = "status") -> Column:
    return is_one_of(status, UNFINISHED_STATUSES)


def is_finished(status: Column | str = "status") -> Column:
    return is_one_of(status, FINISHED_STATUSES)
