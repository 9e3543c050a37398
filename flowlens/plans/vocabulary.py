"""Statuses, event types and variable names written by the workflow servers."""

READY = "Ready"
STARTED = "Started"
COMPLETED = "Completed"
SKIPPED = "Skipped"
ABORTED = "Aborted"
SUSPENDED = "Suspended"
ACTIVE_STATUSES = [READY, STARTED]
CLOSED_STATUSES = [COMPLETED, SKIPPED, ABORTED]

STATUS_AFTER_EVENT = {
    "ACTIVATED": READY,
    "RELEASED": READY,
    "STARTED": STARTED,
    "COMPLETED": COMPLETED,
    "SKIPPED": SKIPPED,
    "ABORTED": ABORTED,
}
CLOSING_EVENTS = ["COMPLETED", "SKIPPED", "ABORTED"]
# Event types that are reported with a business key.
TRACKED_EVENTS = ["ACTIVATED", "STARTED", "COMPLETED", "ABORTED"]

# The two values of `node_instance_log.type`.
NODE_ENTERED, NODE_LEFT = 0, 1

# Variable names and their output column names.
REQUEST_ID = "requestId"
BUSINESS_KEYS = {
    REQUEST_ID: "request_id",
    "facilityId": "facility_id",
    "partyId": "party_id",
}
REPORT_TASK_VARIABLES = {
    "taskType": "task_type",
    **BUSINESS_KEYS,
    "overview": "overview",
}
REPORT_PROCESS_VARIABLES = {"stage": "stage", "count": "counter"}
