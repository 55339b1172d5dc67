"""Chat template grammar and parser, with a renderer that validates its output by round-trip parsing.

::

    conversation = turn*
    turn         = turn_start role role_end text turn_end separator

Control strings must not appear in a role or text. They are escaped by writing their first character as ``&#<code>;``.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple


class ChatSyntaxError(ValueError):
    """Raised when text does not follow the template's grammar."""


class Turn(NamedTuple):
    role: str
    text: str


class ParsedTurn(NamedTuple):
    """A turn with the start and end offsets of its escaped text in the rendered conversation."""

    turn: Turn
    start: int
    end: int


def _build_alternation_regex(strings: Iterable[str]) -> str:
    return "|".join(
        map(re.escape, sorted(set(strings), key=lambda string: (-len(string), string)))
    )


@dataclass(frozen=True)
class ChatTemplate:
    """The markers of a chat format. ``reserved`` lists additional control strings that must not appear in content."""

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def __post_init__(self):
        if any(
            not marker or marker[0] in "&;0123456789"
            for marker in (*self._controls, self.role_end)
        ):
            raise ValueError(
                "a marker must not be empty, or start with an ampersand, a semicolon or a digit"
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.turn_start, self.turn_end, *self.reserved

    @cached_property
    def _control(self) -> re.Pattern:
        return re.compile(_build_alternation_regex(self._controls))

    @cached_property
    def _escapes(self) -> dict[str, str]:
        return {
            f"&#{ord(marker[0])};": marker[0]
            for marker in ("&", self.role_end, *self._controls)
        }

    @cached_property
    def _escape_sequence(self) -> re.Pattern:
        return re.compile(_build_alternation_regex(self._escapes))

    def unescape(self, content: str) -> str:
        return self._escape_sequence.sub(lambda match: self._escapes[match[0]], content)

    def _escape(self, content: str, markers: tuple[str, ...], level: int) -> str:
        """Escape ``content`` at the given level.

        Level 0 changes nothing, level 1 escapes the first character of each marker or escape sequence, and level 2
        escapes every character that could start one.
        """
        if not level:
            return content
        conflict_pattern = _build_alternation_regex(
            marker if level == 1 else marker[0] for marker in (*markers, *self._escapes)
        )
        return re.sub(
            f"(?s)(?={conflict_pattern}).", lambda match: f"&#{ord(match[0])};", content
        )

    def parse(self, rendered: str) -> list[ParsedTurn]:
        """Parse turns left to right without backtracking. Raise ``ChatSyntaxError`` on malformed or partial turns."""
        turns = []
        position = 0
        turn_suffix = self.turn_end + self.separator
        while position < len(rendered):
            if not rendered.startswith(self.turn_start, position):
                raise ChatSyntaxError(f"expected the start of a turn at {position}")
            role_start = position + len(self.turn_start)
            control_match = self._control.search(rendered, role_start)
            if not control_match or not rendered.startswith(
                turn_suffix, end := control_match.start()
            ):
                raise ChatSyntaxError(f"the turn at {position} is not closed")
            role, delimiter, text = rendered[role_start:end].partition(self.role_end)
            if not delimiter:
                raise ChatSyntaxError(f"the turn at {position} has no role")
            turns.append(
                ParsedTurn(
                    Turn(self.unescape(role), self.unescape(text)), end - len(text), end
                )
            )
            position = end + len(turn_suffix)
        return turns

    def _reads_back(self, rendered: str, turn: Turn) -> bool:
        try:
            return [parsed.turn for parsed in self.parse(rendered)] == [turn]
        except ChatSyntaxError:
            return False

    def render(self, turn: Turn) -> tuple[str, bool]:
        """Render a turn at the lowest escape level that round-trips. Return the text and whether it was escaped."""
        for level in range(3):
            role = self._escape(turn.role, (*self._controls, self.role_end), level)
            text = self._escape(turn.text, self._controls, level)
            rendered = f"{self.turn_start}{role}{self.role_end}{text}{self.turn_end}{self.separator}"
            if self._reads_back(rendered, turn):
                return rendered, level > 0
        raise ChatSyntaxError(
            "the template is ambiguous: no escaping lets a turn be read back"
        )
