"""Log categories and message patterns that identify server events. Configurable per site."""

from collections.abc import Mapping
from dataclasses import dataclass, fields


@dataclass(frozen=True)
class LogPatterns:
    # Exact category names.
    endpoint_category: str = "app.api.TaskResource"
    boot_category: str = "app.boot.Main"

    # Message prefixes for the endpoint and boot categories.
    get_request: str = "Getting task "
    get_reply: str = "Returning task content"
    skip_request: str = "Skipping task "
    skip_reply: str = "Task skipped"
    failure_reply: str = "Returning Failure"
    server_stopping: str = "Server stopping"
    server_up: str = "Server up"

    # A literal substring that identifies a lock conflict, and a regex for the session ID on the same line.
    lock_conflict: str = "OptimisticLockException"
    locked_session: str = r"\[Session#([0-9]+)\]"

    # Message regexes. Their capture groups are (task), (user, operation, task) and (container), respectively.
    failed_commit: str = r"\ACould not commit task ([0-9]{1,18}):"
    denial: str = r"User '([^']*)' may not ([A-Za-z]+) task ([0-9]{1,18})\z"
    missing_container: str = r"\AContainer '([^']*)' is not running here\z"

    @classmethod
    def of(cls, overrides: Mapping[str, str] | None) -> "LogPatterns":
        """Return the default patterns with `overrides` applied. Raise `ValueError` for unknown names."""
        valid_names = [field.name for field in fields(cls)]
        if unknown_names := sorted(set(overrides or ()) - set(valid_names)):
            raise ValueError(
                f"unknown log patterns {unknown_names}; the patterns are {', '.join(valid_names)}"
            )
        return cls(**(overrides or {}))


# A substring present in every match of each default regex. Scanning for it is much faster than running the regex.
PREFILTER_SUBSTRINGS = {
    LogPatterns.failed_commit: "Could not commit task ",
    LogPatterns.denial: "' may not ",
    LogPatterns.missing_container: "' is not running here",
}
