"""Generate a small random history dataset of edge cases that still conform to the schemas.

All data is synthetic, including the corrupted log lines and response bodies. It has frequent key collisions,
skew (one key holds a third of most tables), orphaned foreign keys, inconsistent timestamps and unusual strings.
"""

import json
import random
from datetime import datetime, timedelta

TEXTS = [
    "",
    " ",
    "1",
    "2",
    "3",
    "02",
    "R1",
    "R2",
    "F1",
    "F2",
    "P1",
    "r1",
    "é",
    "é",
    "～",
    "\U0001f4ce",
    None,
]
NUMBERS = [
    "9",
    "9.0",
    " 010 ",
    "-3",
    "8.5",
    "9\n",
    "\t9",
    "1e3",
    "NaN",
    "12f",
    "1,5",
    "+4",
    ".5",
    "٩",
    "1" * 40,
]
DATES = [
    "2023-02-28 23:59:59",
    " 2024-02-29 00:00:00 ",
    "2023-02-29 00:00:00",
    "2023-05-01",
    "2023-05-01T10:00:00",
]
DESCRIPTIONS = [
    "Assess risk",
    "Assess risk ",
    "Verify\nidentity",
    "S\U0001f4cegn offer:\r\nthe limit",
    "Sgn offer: limit",
    "up to 50% of",
    "50\\ more",
    'the client\'s "final" word',
    "27",
    "null",
    " \x01",
    "",
    None,
]
USERS = ["flowadmin", "FlowAdmin", "ann", "bob", "cy", "éva", "left", "", "desk"]
GROUPS = ["backoffice", "desk", "Desk", "empty", "ann"]
CONTAINERS = [
    "app_1.0",
    "app_1.1",
    "app_2.0-SNAPSHOT",
    "my_app_1.0",
    "plain",
    "app_",
    "_1.0",
]
STATUSES = [
    "Ready",
    "Ready",
    "Ready",
    "Started",
    "Started",
    "Suspended",
    "Completed",
    "Aborted",
    "ready",
]
EVENT_TYPES = [
    "ACTIVATED",
    "STARTED",
    "STARTED",
    "RELEASED",
    "UPDATED",
    "COMPLETED",
    "COMPLETED",
    "SKIPPED",
    "ABORTED",
]
BOUNDARY_DATES = [datetime(2023, month, 1) for month in (1, 4, 5, 6, 7)]
EDGE_CASE_TIMESTAMPS = [
    datetime(1970, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 999_500),
    datetime(2023, 3, 12, 2, 30),
]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "7",
    '"[]"',
    "<html>",
    '{"type": "FAILURE"}',
    "[1] tail",
    "['a']",
    "[1],[2]",
    "[1]]",
]

LOG_MESSAGE_TEMPLATES = [
    "Getting task {task} of container {container}",
    "Skipping task {task} of container {container} for user {user}",
    "Getting task 99999999999999999999 of container ",
    "Returning task content '{{",
    "Task skipped",
    "Returning Failure response: app.db.QueryException: refused) really",
    "Could not commit task {task}: app.tx.CommitException: undone",
    "Could not commit task 007: app.tx.OptimisticLockException: stale row [Session#1] [Session#2]",
    "Could not commit task 1234567890123456789: too long",
    "app.DeniedException: User '{user}' may not Skip task {task}",
    "User '{user}' may not Skip task {task} today",
    "Container '{container}' is not running here",
    "Container 'it's' is not running here",
    "app.HeapErrorExceptional  and \r more",
    "",
]
CONTINUATION_LINES = [
    "",
    "\tat app.Worker$2.run(Worker.java:17)",
    "Caused by: app.tx.OptimisticLockException: stale row [Session#1]",
    "Caused by: app.tx.OptimisticLockException: stale row [Session#01]",
    "Caused by: app.net.Socket$ResetException",
    "Caused by: : nothing",
    " Caused by: indented",
    "[Session#3] alone, near task 12",
    "2023-06-30 10:00:00,000 INFO  [cut] (off)",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    return _HistoryGenerator(seed).tables()


class _HistoryGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.instances = [1, *range(3, 60), -5, 2**63 - 1]
        self.tasks = [1, *range(3, 120), 0, -7, 2**53 + 1]

    def skewed(self, values: list):
        """Return the first value with probability 1/3; otherwise pick uniformly from all values."""
        return values[0] if self.random.random() < 1 / 3 else self.pick(values)

    def maybe(self, value):
        return None if self.random.random() < 0.2 else value

    def time(self) -> datetime:
        typical_ts = datetime(2022, 12, 1) + timedelta(
            microseconds=self.random.randrange(225 * 86_400 * 10**6)
        )
        return self.pick(
            [
                typical_ts,
                typical_ts,
                typical_ts,
                typical_ts,
                self.pick(BOUNDARY_DATES),
                self.pick([typical_ts, *EDGE_CASE_TIMESTAMPS]),
            ]
        )

    def ids(self, count: int) -> list[int]:
        """Return shuffled unique ids: a dense range plus a few extreme 64-bit values."""
        ids = [*range(count - 3), -(2**63), 2**40, 2**63 - 1]
        self.random.shuffle(ids)
        return ids

    def task_id(self) -> int:
        return self.skewed([*self.tasks, 2, 999])

    def instance_id(self) -> int:
        return self.skewed([*self.instances, 2, 999])

    def tables(self) -> dict[str, list[dict]]:
        events = [self.event(event_id) for event_id in self.ids(700)]
        return {
            "process_instance": [
                self.instance(instance_id) for instance_id in self.instances
            ],
            "task": [self.task(task_id) for task_id in self.tasks],
            "audit_task": [self.audit() for _ in range(150)],
            "node_instance_log": [self.node(row_id) for row_id in self.ids(500)],
            "task_variable": [self.task_variable(row_id) for row_id in self.ids(900)],
            "variable_log": [self.process_variable(row_id) for row_id in self.ids(700)],
            "potential_owner": [
                {
                    "task_id": self.task_id(),
                    "entity_id": self.skewed([*GROUPS, *USERS, "wide7"]),
                }
                for _ in range(250)
            ],
            "task_event": events + [self.skewed(events) for _ in range(200)],
            "membership": [
                *(
                    {
                        "user_id": self.pick(USERS[:6]),
                        "group_id": self.pick(GROUPS[:2] + ["ann"]),
                    }
                    for _ in range(10)
                ),
                *({"user_id": "cy", "group_id": f"wide{index}"} for index in range(80)),
            ],
            "task_command": [self.command(seq) for seq in self.ids(900)],
            "log_line": self.log_lines(),
            "http_response": [
                self.response(response_id) for response_id in self.ids(200)
            ],
        }

    def instance(self, instance_id: int) -> dict:
        return {
            "id": instance_id,
            "process_id": self.skewed(["lending", "Lending", "claims", ""]),
            "container_id": self.skewed(CONTAINERS),
            "active": self.pick([True, False]),
            "parent_id": self.pick(
                [
                    None,
                    1,
                    instance_id - 1,
                    instance_id - 1,
                    instance_id - 1,
                    self.instance_id(),
                ]
            ),
            "start_date": self.time(),
            "end_date": self.maybe(self.time()),
        }

    def task(self, task_id: int) -> dict:
        return {
            "id": task_id,
            "name": self.pick(["Assess", "Sign", "", None]),
            "description": self.pick(DESCRIPTIONS),
            "status": self.pick(STATUSES),
            "actual_owner_id": self.pick([None, self.pick(USERS)]),
            "work_item_id": self.maybe(self.random.randrange(90)),
            "process_instance_id": self.maybe(self.instance_id()),
            "container_id": self.pick([CONTAINERS[0]] * 8 + [CONTAINERS[1], None]),
            "skippable": self.pick([True, False]),
            "priority": self.random.randrange(11),
            "created_on": self.time(),
        }

    def audit(self) -> dict:
        dates = {
            name: self.maybe(self.time())
            for name in ("due_date", "last_modification_date")
        }
        return {"task_id": self.task_id(), **dates}

    def node(self, row_id: int) -> dict:
        return {
            "id": row_id,
            "process_instance_id": self.instance_id(),
            "node_instance_id": self.random.randrange(self.pick([4, 60])),
            "node_name": self.pick(
                ["Start", "Check", "Check > Sign", "Sign", "", None]
            ),
            "type": self.pick([0, 0, 0, 1, 1, 2]),
            "log_date": self.time(),
            "work_item_id": self.maybe(self.random.randrange(5, 200)),
            "sla_due_date": self.maybe(self.time()),
        }

    def task_variable(self, row_id: int) -> dict:
        names = [
            "requestId",
            "facilityId",
            "partyId",
            "taskType",
            "overview",
            "decision",
            "requestid",
            " partyId",
            "",
        ]
        return {
            "id": row_id,
            "task_id": self.task_id(),
            "name": self.skewed(names),
            "value": self.pick([self.pick(TEXTS), str(self.random.randrange(10, 150))]),
            "modification_date": self.time(),
        }

    def process_variable(self, row_id: int) -> dict:
        name = self.skewed(
            [
                "stage",
                "count",
                "amount",
                "riskScore",
                "wantedBy",
                "channel",
                "Stage",
                "\U0001f4ce",
            ]
        )
        values = {
            "stage": ["new", "done", ""],
            "wantedBy": DATES,
            "channel": TEXTS,
            "Stage": [],
        }.get(name, NUMBERS)
        return {
            "id": row_id,
            "process_instance_id": self.instance_id(),
            "process_id": self.pick(["lending", "claims"]),
            "variable_id": name,
            "value": self.pick([*values, None]),
            "log_date": self.time(),
        }

    def event(self, event_id: int) -> dict:
        return {
            "id": event_id,
            "task_id": self.task_id(),
            "log_time": self.time(),
            "type": self.pick([*EVENT_TYPES, "ACTIVATED", "started"]),
            "user_id": self.maybe(self.skewed(USERS)),
        }

    def command(self, seq: int) -> dict:
        return {
            "seq": seq,
            "container_id": self.pick([CONTAINERS[0]] * 9 + [CONTAINERS[1]]),
            "task_id": self.task_id(),
            "action": self.pick(
                ["get", "start", "start", "complete", "complete", "skip", "Skip"]
            ),
            "user_id": self.maybe(self.pick(USERS)),
        }

    def log_lines(self) -> list[dict]:
        line_counts = {
            "a/server.log.1": 400,
            "a/server.log.2": 150,
            "b/logs/server.log": 250,
            "c": 150,
            "z/one": 1,
        }
        lines = [
            {
                "file": file,
                "line_no": 3 * index - 10,
                "line": self.pick([self.header(), self.pick(CONTINUATION_LINES)]),
            }
            for file, line_count in line_counts.items()
            for index in range(line_count)
        ]
        lines += [
            {"file": "d/no.header", "line_no": index, "line": line}
            for index, line in enumerate(CONTINUATION_LINES)
        ]
        self.random.shuffle(lines)
        return lines

    def header(self) -> str:
        day = self.pick(
            ["2023-06-30"] * 8
            + ["2023-03-12", "2023-02-30", "1970-01-01", "1969-07-20"]
        )
        time_of_day = f"0{self.pick('0222')}:{self.random.randrange(20):02d}:{self.pick(['00,000', '00,001', '59,999'])}"
        level = self.pick(["INFO ", "WARN ", "ERROR", "FATAL", "WARNING   "])
        category = self.skewed(
            [
                "app.api.TaskResource",
                "app.api.TaskResource",
                "app.api.TaskResource2",
                "a [b",
                "",
            ]
        )
        thread = self.skewed(["task-1", "Timer-2 (background)", "", "x] (y"])
        template_args = {
            "task": self.task_id(),
            "container": self.pick(CONTAINERS),
            "user": self.pick(USERS),
        }
        message = self.pick(LOG_MESSAGE_TEMPLATES).format(**template_args)
        if self.random.random() < 0.1:
            category = "app.boot.Main"
            message = self.pick(
                ["Server stopping", "Server up after 9 ms", "Server busy"]
            )
        return f"{day} {time_of_day} {level} [{category}] ({thread}) {message}"

    def response(self, response_id: int) -> dict:
        kind = self.skewed(
            [
                "server",
                "controller",
                "manifest",
                "instances",
                "items",
                "items",
                "Server",
            ]
        )
        body = json.dumps(
            self.document(kind),
            indent=self.pick([None, 1]),
            ensure_ascii=self.pick([True, False]),
        )
        return {
            "response_id": response_id,
            "kind": kind,
            "pool_id": self.skewed(["north", "south", "North"]),
            "server_id": self.skewed(["a", "b", "c", "e"]),
            "fetched_at": self.time(),
            "work_item_id": self.maybe(self.random.randrange(90)),
            "name": self.maybe(self.pick(["box", "", " "])),
            "body": self.pick([body] * 6 + [body[:-1], self.pick(MALFORMED_BODIES)]),
        }

    def document(self, kind: str) -> object:
        invalid_elements = [None, 5, "text", [], {}, '{"id": 1}', {"release-id": "app"}]
        elements = [
            self.pick([self.element(kind)] * 6 + [self.pick(invalid_elements)])
            for _ in range(self.random.randrange(7))
        ]
        payload = self.pick(
            [elements] * 9 + [self.pick([None, {}, "[]", self.element(kind)])]
        )
        return {
            "server": {"result": {"kie-containers": {"kie-container": payload}}},
            "controller": {"container-spec": payload},
            "manifest": {"artifacts": payload},
            "instances": {"process-instance": payload},
        }.get(kind, payload)

    def element(self, kind: str) -> dict:
        def pick_number() -> object:
            return self.pick(
                [self.instance_id()] * 4
                + [self.pick([None, "7", 7.0, 7.5, True, 2**63, -(2**63), [7]])]
            )

        def pick_text(*choices: str) -> object:
            return self.pick(
                [self.pick(choices)] * 9 + [self.pick([None, 1.0, True, {}])]
            )

        if kind == "instances":
            return {"process-instance-id": pick_number()}
        if kind == "items":
            return {
                "title": pick_text(*DESCRIPTIONS),
                "id": pick_number(),
                "inner": {"url": "x"},
                self.pick(["pages", "url"]): pick_number(),
            }
        release = [
            pick_text("org", "Org"),
            pick_text("app", "my_app"),
            pick_text("1.0", "1.1", " 1.0", "2.0-SNAPSHOT", "2.0-snapshot", "", " "),
        ]
        if kind == "manifest":
            return dict(zip(["group_id", "artifact_id", "version"], release))
        return {
            "container-id": "alias",
            "release-id": dict(zip(["group-id", "artifact-id", "version"], release)),
        }
