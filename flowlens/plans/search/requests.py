"""Default requests for the search jobs."""

from flowlens.operators.filters import condition, group, request
from flowlens.plans.periods import LAST_MONTH_START
from flowlens.plans.vocabulary import ACTIVE_STATUSES

ADMINISTRATOR = "flowadmin"

BY_BUSINESS_KEY = request(
    group(
        "OR",
        condition("requestId", "IN", "1"),
        condition("facilityId", "IN", "2"),
        condition("partyId", "IN", "3"),
    ),
    order_by="lastModificationDate",
    ascending=False,
)

NEWEST_INSTANCES = request(
    condition("processinstanceid", "GREATER_THAN", 9),
    order_by="processinstanceid",
    ascending=False,
)

SAVED_QUERY_REQUESTS = {
    "closings": request(condition("LASTTIME", "GREATER_OR_EQUAL", LAST_MONTH_START)),
    "process_variables": NEWEST_INSTANCES,
}

URGENT_WORK = request(
    condition("status", "IN", *ACTIVE_STATUSES),
    condition("priority", "GREATER_OR_EQUAL", 5),
    order_by="createdOn",
)

STATUS_FILTER_REQUESTS = {
    "active": request(condition("status", "IN", *ACTIVE_STATUSES)),
    "given_up": request(condition("status", "IN", "Skipped", "Aborted")),
}

COUNTER_COMPARISON_REQUESTS = {
    operator: request(condition("counter", operator, 9))
    for operator in (
        "EQUALS",
        "NOT_EQUALS",
        "GREATER_THAN",
        "GREATER_OR_EQUAL",
        "LESS_THAN",
        "LESS_OR_EQUAL",
    )
}

DESCRIPTION_PATTERN_REQUESTS = [
    request(condition("description", "LIKE", pattern))
    for pattern in (
        "Assess risk",
        "Verify%",
        "S_gn offer:%limit%",
        r"%50\%%",
        "%client's%",
    )
]

_DUE_IN_SPRING = condition("dueDate", "BETWEEN", "2023-03-01 12:00", "2023-05-31 12:00")
DUE_DATE_RANGE_REQUESTS = {
    "window": request(
        _DUE_IN_SPRING, condition("actualOwner", "NOT_IN", ADMINISTRATOR)
    ),
    "outside": request(group("NOT", _DUE_IN_SPRING)),
    "undated": request(
        condition("dueDate", "IS_NULL"), condition("actualOwner", "IS_NOT_NULL")
    ),
    "nobody": request(condition("actualOwner", "IN")),
}

_REQUEST_ID_FILTER = condition("requestId", "IN", "R1", "R2")
_FACILITY_ID_FILTER = condition("facilityId", "IN", "F1", "F2")
_PARTY_ID_FILTER = condition("partyId", "IN", "P1", "P2")
BUSINESS_KEY_REQUESTS = {
    "strict": request(
        group(
            "AND",
            _REQUEST_ID_FILTER,
            group("OR", _FACILITY_ID_FILTER, _PARTY_ID_FILTER),
        )
    ),
    "loose": request(
        group(
            "AND",
            _REQUEST_ID_FILTER,
            group("OR", _REQUEST_ID_FILTER, _FACILITY_ID_FILTER, _PARTY_ID_FILTER),
        )
    ),
    "negated": request(
        group(
            "AND",
            _REQUEST_ID_FILTER,
            group("NOT", group("OR", _FACILITY_ID_FILTER, _PARTY_ID_FILTER)),
        )
    ),
}
