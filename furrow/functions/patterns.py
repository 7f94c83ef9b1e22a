"""Translate rule patterns from Python regex syntax to the Java syntax that Spark uses."""

from __future__ import annotations

import re

from furrow.functions.cells import WHITESPACE

_WORD = r"\p{L}\p{N}_"
_SPACE = "".join(rf"\x{{{ord(character):X}}}" for character in WHITESPACE)

# Java supports nested character classes, so these also work inside brackets.
_CLASSES = {
    r"\w": f"[{_WORD}]",
    r"\W": f"[^{_WORD}]",
    r"\d": r"\p{Nd}",
    r"\D": r"\P{Nd}",
    r"\s": f"[{_SPACE}]",
    r"\S": f"[^{_SPACE}]",
    r"\v": r"\x0B",
}
_OUTSIDE_BRACKETS = {
    **_CLASSES,
    r"\b": f"(?:(?<=[{_WORD}])(?![{_WORD}])|(?<![{_WORD}])(?=[{_WORD}]))",
    r"\B": f"(?:(?<=[{_WORD}])(?=[{_WORD}])|(?<![{_WORD}])(?![{_WORD}]))",
    r"\Z": r"\z",
    "{": r"\{",
}
_INSIDE_BRACKETS = {
    **_CLASSES,
    r"\b": r"\x08",
    **{symbol: "\\" + symbol for symbol in "[]&# "},
}

_CODE_POINT = r"(?P<code_point>\\(?:N\{[^}]*\}|U[0-9a-fA-F]{8}|[0-3][0-7]{2}|0[0-7]?))"
_MEMBER = re.compile(rf"{_CODE_POINT}|\\.|.", re.DOTALL)
_TOKEN = re.compile(
    _CODE_POINT + r"""
    | \\.
    | (?P<opening>\[\^?+) (?P<members>\]?+(?:\\.|[^\]\\])*) \]
    | (?P<named>\(\?P<\w+>)
    | \(\?P=(?P<recalled>\w+)\)
    | (?P<comment>\(\?\#[^)]*\))
    | (?P<unsupported>\(\?\( | \(\?[imsx]*[aL])
    | \{(?P<at_most>,[0-9]*)\} | \{[0-9]+,?[0-9]*\} | \{
    """,
    re.VERBOSE | re.DOTALL,
)
_TEMPLATE_TOKEN = re.compile(
    r"\\[0-3][0-7]{2}|\\0[0-7]?|\\(?P<number>[0-9]{1,2})|\\g<(?P<name>\w+)>|\\.|.",
    re.DOTALL,
)


def to_java_pattern(pattern: str) -> str:
    """Convert a Python regex to Java syntax. Raises ``re.error`` if it is invalid or unsupported."""
    group_indices = re.compile(pattern).groupindex

    def translate_class_member(token: re.Match) -> str:
        if token["code_point"]:
            return rf"\x{{{ord(token[0].encode().decode('unicode_escape')):X}}}"
        return _INSIDE_BRACKETS.get(token[0], token[0])

    def translate_token(token: re.Match) -> str:
        match token.lastgroup:
            case "code_point":
                return translate_class_member(token)
            case "members":
                return (
                    token["opening"]
                    + _MEMBER.sub(translate_class_member, token["members"])
                    + "]"
                )
            case "named":
                return "("
            case "recalled":
                return rf"(?:\{group_indices[token['recalled']]})"
            case "comment":
                return ""
            case "at_most":
                return f"{{0{token['at_most']}}}"
            case "unsupported":
                raise re.error(
                    "conditional groups and the ASCII flag are not supported"
                )
        return _OUTSIDE_BRACKETS.get(token[0], token[0])

    # d (UNIX_LINES): only a line feed ends a line. u (UNICODE_CASE): Unicode-aware case folding.
    return "(?du)" + _TOKEN.sub(translate_token, pattern)


def to_java_replacement(template: str, pattern: str) -> str:
    """Convert a ``re.sub`` template to Java syntax. Raises ``re.error`` for an unknown group."""
    compiled = re.compile(pattern)
    try:
        compiled.sub(template, "")
    except IndexError as error:
        raise re.error(str(error)) from error

    def translate_token(token: re.Match) -> str:
        if group := token["number"] or token["name"]:
            return f"${int(compiled.groupindex.get(group, group))}"
        literal = re.match("", "").expand(token[0])
        return re.sub(r"[\\$0-9]", r"\\\g<0>", literal)

    return _TEMPLATE_TOKEN.sub(translate_token, template)
