"""ChatML, the default chat template, with escaping that prevents control token injection.

In turn text, ``<`` followed by any number of backslashes and ``|`` gets one more backslash. Escaped
text therefore contains no control tokens, other backslashes are unchanged, and the escaping is
reversible. Roles are percent-encoded.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

# ChatML control tokens.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
_NEEDS_ESCAPE = re.compile(r"<(?=\\*\|)")
_ESCAPED = re.compile(r"<\\(?=\\*\|)")


class Turn(NamedTuple):
    role: str
    text: str


ChatTemplate = Callable[[Sequence[Turn]], str]


def render_chatml(turns: Sequence[Turn]) -> str:
    """Render the turns as a single ChatML string."""
    return "".join(
        f"{TURN_START}{role if role.isalnum() else quote(role)}\n{escape(text)}{TURN_END}"
        for role, text in turns
    )


def parse_chatml(formatted: str) -> list[Turn]:
    """Parse the output of ``render_chatml`` back into turns."""
    *blocks, remainder = formatted.split(TURN_END)
    if remainder or not all(block.startswith(TURN_START) for block in blocks):
        raise ValueError("not a sequence of ChatML turns")
    split_blocks = (block.removeprefix(TURN_START).partition("\n") for block in blocks)
    return [Turn(unquote(role), unescape(text)) for role, _, text in split_blocks]


def escape(text: str) -> str:
    """Escape control tokens so that the text can be embedded in a turn."""
    return _NEEDS_ESCAPE.sub(r"<\\", text) if "<" in text else text


def unescape(text: str) -> str:
    """Restore the original text from the output of ``escape``."""
    return _ESCAPED.sub("<", text)
