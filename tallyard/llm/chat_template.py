"""Declarative chat templates that define role transitions, turn delimiters and loss masking."""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

# Sink state for conversations with an invalid role sequence. It has no outgoing transitions.
INVALID_STATE = "broken"


@dataclass(frozen=True)
class Markup:
    """A role's opening and closing delimiters, with loss flags for its text and closing delimiter."""

    opening: str
    closing: str
    loss_on_text: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format whose ``transitions`` map each state and role to the next state, starting from the first listed.

    The ``controls`` strings are escaped in message text, and every delimiter must contain at least one of them.
    Roles without markup are rendered by name, using the three ``other_role`` delimiters.
    """

    markup: Mapping[str, Markup]
    transitions: Mapping[str, Mapping[str, str]]
    final_states: Sequence[str]
    controls: Sequence[str]
    other_role: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")

    def __post_init__(self) -> None:
        delimiters = [
            delimiter
            for markup in self.markup.values()
            for delimiter in (markup.opening, markup.closing)
        ]
        if not all(
            any(control in delimiter for control in self.controls)
            for delimiter in delimiters
        ):
            raise ValueError("Every opening and closing must hold a control string")
        if any(
            len(control) < 2 or "\\" in control
            for control in (*self.controls, *self.other_role)
        ):
            raise ValueError(
                "A control string needs two characters or more, and no backslash"
            )
        if not {
            state for targets in self.transitions.values() for state in targets.values()
        } <= set(self.transitions):
            raise ValueError("A transition leads to a state that is not listed")

    @property
    def start(self) -> str:
        return next(iter(self.transitions))

    def step(self, state: str, role: str) -> str:
        return self.transitions.get(state, {}).get(role, INVALID_STATE)

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """Return a turn's opening delimiter, escaped text and closing delimiter, each with its loss flag."""
        prefix, separator, suffix = self.other_role
        markup = self.markup.get(role) or Markup(
            prefix + self.escape(role) + separator, suffix
        )
        escaped_text = self.escape(text)
        return [
            (markup.opening, False),
            (escaped_text, markup.loss_on_text),
            (markup.closing, markup.loss_on_closing),
        ]

    def escape(self, text: str) -> str:
        """Put a backslash after the first character of each control string. Other text stays exactly as it is."""
        return self._control_start.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return re.sub(rf"({self._control_start.pattern})\\", r"\1", text)

    def read_turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse formatted text and yield the role and original text of each turn."""
        roles, position = list(self.markup), 0
        while position < len(formatted):
            if not (match := self._turn.match(formatted, position)):
                raise ValueError(
                    f"No turn of this template starts at position {position}"
                )
            group, position = match.lastindex, match.end()
            role = (
                roles[group - 1]
                if group <= len(roles)
                else self.unescape(match[group - 1])
            )
            yield role, self.unescape(match[group])

    @cached_property
    def _control_start(self) -> re.Pattern:
        """The first character of a control string, or of its beginning at a text's end, where a marker follows.

        Backslashes are skipped, so the same places match before and after escaping, which makes it reversible.
        """

        def build_start_pattern(control: str) -> str:
            lookahead = "".join(
                rf"\\*(?:{re.escape(character)}|\Z)" for character in control[1:]
            )
            return f"{re.escape(control[0])}(?={lookahead})"

        return re.compile(
            "|".join(map(build_start_pattern, (*self.controls, *self.other_role)))
        )

    @cached_property
    def _turn(self) -> re.Pattern:
        role_delimiters = [
            *((markup.opening, markup.closing) for markup in self.markup.values()),
            self.other_role,
        ]
        return re.compile(
            "|".join(
                "(.*?)".join(map(re.escape, delimiters))
                for delimiters in role_delimiters
            ),
            re.DOTALL,
        )


# An optional system prompt, then alternating user and assistant turns. Loss is computed on assistant text only.
INSTRUCTION_TEMPLATE = ChatTemplate(
    markup={
        "system": Markup("<<SYS>>\n", "\n<</SYS>>\n"),
        "user": Markup("<s>[INST] ", " [/INST]"),
        "assistant": Markup("[ANSWER] ", "</s>", loss_on_text=True),
    },
    transitions={
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    final_states=("answered",),
    controls=("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "[ANSWER]"),
)
