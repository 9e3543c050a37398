"""Chat templates as column expressions: marking turns, escaping control strings, and reading both back."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_PER_EXCERPT = 128


@dataclass(frozen=True)
class ChatTemplate:
    """A template that formats each turn as `turn_start`, the role, `role_end`, the text and `turn_end`.

    To prevent injection, any of these three delimiters or the `reserved` strings found in a role or text is escaped
    by inserting a backslash after its first character. If that position already has backslashes, one more is added,
    so escaping is always reversible. All other text is unchanged.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "a control string needs two characters, no backslash, and no other's first one inside"
            )
        if sum(
            control.startswith(prefix)
            for control in self.controls
            for prefix in self.controls
        ) > len(self.controls):
            raise ValueError("no control string may begin with another")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._opener("*"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"{self._opener('+')}\\", "$1")

    def header(self, role: Column) -> Column:
        """Build the header that precedes a turn's text."""
        return F.concat(F.lit(self.turn_start), self.escape(role), F.lit(self.role_end))

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation back into an array of `(role, text)` structs."""

        def parse_turn(turn: Column) -> Column:
            body = F.left(turn, F.length(turn) - len(self.turn_end))
            role, text = (
                self.unescape(F.split_part(body, F.lit(self.role_end), F.lit(part)))
                for part in (1, 2)
            )
            return F.struct(role.alias("role"), text.alias("text"))

        turns = F.split(formatted, _quote_regex(self.turn_start))
        return F.transform(F.filter(turns, lambda _, index: index > 0), parse_turn)

    def read_trained_text(self, formatted: Column, spans: Column) -> Column:
        """Extract, unescape and concatenate the text covered by the loss mask spans.

        Character lookups scan from the start of the string, so spans are sliced from excerpts, not the full text.
        """

        def build_excerpt(group: Column) -> Column:
            start = F.get(group, 0)["start"]
            last_span = F.try_element_at(group, F.lit(-1))
            text = F.substr(
                formatted, start + 1, last_span["start"] + last_span["length"] - start
            )
            return F.struct(
                group.alias("spans"), start.alias("start"), text.alias("text")
            )

        def extract_spans(excerpt: Column) -> Column:
            return F.transform(
                excerpt["spans"],
                lambda span: self.unescape(
                    F.substr(
                        excerpt["text"],
                        span["start"] - excerpt["start"] + 1,
                        span["length"],
                    )
                ),
            )

        group_starts = F.sequence(
            F.lit(1), F.greatest(F.size(spans), F.lit(1)), F.lit(SPANS_PER_EXCERPT)
        )
        groups = F.transform(
            group_starts, lambda start: F.slice(spans, start, SPANS_PER_EXCERPT)
        )
        return F.array_join(
            F.flatten(F.transform(F.transform(groups, build_excerpt), extract_spans)),
            "",
        )

    def _opener(self, quantifier: str) -> str:
        """A pattern that captures the first character of a control string with so many backslashes after it.

        One look at a character rules out most places before any control string is tried.
        """
        first_chars = "".join(sorted({_quote_regex(text[0]) for text in self.controls}))
        alternatives = "|".join(
            rf"{_quote_regex(text[0])}(?=\\{quantifier}+{_quote_regex(text[1:])})"
            for text in self.controls
        )
        return f"(?=[{first_chars}])({alternatives})"


def _quote_regex(text: str) -> str:
    return rf"\Q{text}\E"
