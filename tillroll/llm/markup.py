"""Minimal HTML parsing for corpus jobs: extracts visible text and the attributes of selected tags.

Malformed markup is handled much as in a browser: an unclosed comment, script or tag extends to the end of the page.
"""

import html
import re
from collections.abc import Iterator

# Elements that start a new line of text.
_BLOCK_TAGS = (
    "address article aside blockquote br caption dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
    "hr li main nav ol option p pre section table td th title tr ul"
).split()

_REST_OF_TAG = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_HIDDEN_CONTENT = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template)(?=[\s/>]).*?(?:</\1\s*>|\Z))",
    re.I | re.S,
)
_TAG = re.compile(rf"<(?=[A-Za-z/!?])(/?)([^\s/>]*+)({_REST_OF_TAG})>?")
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_TAG_SEPARATORS = dict.fromkeys(_BLOCK_TAGS, "\n")


class ParsedPage:
    """An HTML page tokenized into tags and text, with comments, scripts and styles removed."""

    def __init__(self, source: str):
        parts = _TAG.split(_HIDDEN_CONTENT.sub("", source).replace("\n", " "))
        self._texts = parts[::4]
        self._slashes = parts[1::4]
        self._attributes = parts[3::4]
        self._names = [name.lower() for name in parts[2::4]]

    def text(self) -> str:
        """Return the visible text, with one line per block element and whitespace collapsed."""
        joined = "".join(
            text + _TAG_SEPARATORS.get(name, "")
            for text, name in zip(self._texts, [*self._names, ""])
        )
        return "\n".join(
            filter(
                None,
                (_normalize_whitespace(line) for line in joined.split("\n") if line),
            )
        )

    def tags(self, *names: str) -> Iterator[tuple[str, dict[str, str], str]]:
        """Yield (name, attributes, text up to the next tag) for each opening tag whose name is in `names`."""
        for name, closing_slash, attributes, text in zip(
            self._names, self._slashes, self._attributes, self._texts[1:]
        ):
            if name in names and not closing_slash:
                pairs = reversed(_ATTRIBUTE.findall(attributes))
                yield name, {
                    key.lower(): _unescape_attribute("".join(value))
                    for key, *value in pairs
                }, _normalize_whitespace(text)


def _unescape(text: str) -> str:
    # Truncate numeric references: Python rejects very long integers, and eight digits already exceed the Unicode range.
    return html.unescape(
        re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text) if "&#" in text else text
    )


def _unescape_attribute(value: str) -> str:
    """Unescape only character references that end in a semicolon, so that '?a=1&copy=2' is left unchanged."""
    return (
        re.sub(r"&#?\w++;", lambda match: _unescape(match[0]), value)
        if "&" in value
        else value
    )


def _normalize_whitespace(text: str) -> str:
    text = _unescape(text)
    has_single_spaces = text.isprintable() and "  " not in text
    return text.strip() if has_single_spaces else " ".join(text.split())
