"""The parts of a resource id: ``/subscriptions/S/resourceGroups/G/providers/P/TYPE/NAME``.

Markers are found in any case, and the parts keep the id's own spelling. Ids of other shapes
give null for the parts they lack.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _regexp_extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    """Like ``regexp_extract``, but return null for no match to distinguish it from an empty match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), group), 0)


def provider_segment(resource_id: Column) -> Column:
    """Extract the segment after ``/providers/``, even if it is the last segment of the id."""
    return _regexp_extract_or_null(resource_id, "(?i)/providers/([^/]*)")


def parse_resource_id(resource_id: Column) -> dict[str, Column]:
    """Parse a resource id into its five attributes.

    The type is everything between the first occurrence of the provider and the resource name, so
    the type of a nested resource includes its parent: ``workspaces/w1/runtimes``.
    """
    provider = _regexp_extract_or_null(resource_id, "(?i)/providers/([^/]*)/")
    # Prepend the provider so that a constant pattern can find its first occurrence with a backreference.
    resource_type = F.regexp_extract(
        F.concat(provider, F.lit("/"), resource_id), r"(?isu)\A([^/]*/).*?\1(.*)/", 2
    )
    return {
        "subscription_id": _regexp_extract_or_null(
            resource_id, "(?i)/subscriptions/([^/]*)/"
        ),
        "resource_group_name": _regexp_extract_or_null(
            resource_id, "(?i)/resourceGroups/([^/]*)/"
        ),
        "provider_namespace": provider,
        "resource_type": F.nullif(resource_type, F.lit("")),
        "resource_name": F.when(
            resource_id.contains("/"), F.substring_index(resource_id, "/", -1)
        ),
    }
