"""Parse licence expressions such as ``MIT OR (GPL-2.0 WITH Classpath-exception-2.0)``.

Expressions are converted to postfix notation with the shunting-yard algorithm (Dijkstra, 1961),
then evaluated to determine which licence terms apply to the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from enum import IntEnum


class LicenseTerms(IntEnum):
    """Licence categories from least to most restrictive. Unknown terms rank as the highest risk."""

    PUBLIC_DOMAIN = 0
    PERMISSIVE = 1
    WEAK_COPYLEFT = 2
    COPYLEFT = 3
    RESTRICTED = 4
    UNKNOWN = 5


# SPDX licence families by category. Identifiers are assigned to a family by longest prefix match.
LICENSE_FAMILIES = {
    LicenseTerms.PUBLIC_DOMAIN: ("0bsd", "cc0", "public-domain", "unlicense"),
    LicenseTerms.PERMISSIVE: (
        "apache",
        "bsd",
        "bsl",
        "cc-by",
        "isc",
        "mit",
        "psf",
        "zlib",
    ),
    LicenseTerms.WEAK_COPYLEFT: ("cddl", "epl", "lgpl", "mpl"),
    LicenseTerms.COPYLEFT: ("agpl", "cc-by-sa", "eupl", "gfdl", "gpl", "odbl"),
    LicenseTerms.RESTRICTED: (
        "all-rights-reserved",
        "busl",
        "cc-by-nc",
        "cc-by-nd",
        "sspl",
    ),
}
# Exceptions that let other works link to a copyleft work without inheriting its licence.
LINKING_EXCEPTIONS = ("classpath-exception", "gcc-exception", "linux-syscall-note")

PRECEDENCE = {"or": 1, "and": 2, "with": 3}

_TERMS_BY_FAMILY = {
    family: terms for terms, families in LICENSE_FAMILIES.items() for family in families
}
_FAMILY_PATTERN = re.compile(
    f"({'|'.join(sorted(_TERMS_BY_FAMILY, key=len, reverse=True))})(?:[-+]|$)"
)
_TOKEN_PATTERN = re.compile(r"[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?|\S")


class MalformedExpression(ValueError):
    """Raised when the text does not start with a complete licence expression."""


def to_postfix(text: str) -> list[str]:
    """Parse the expression at the start of ``text`` into lowercase tokens in postfix order.

    ``with`` binds tighter than ``and``, and ``and`` tighter than ``or``. Parsing stops at the first
    token that cannot continue the expression, such as a full stop or a comment terminator.
    """
    output, operator_stack = [], []
    expects_operand, depth = True, 0
    for token in map(re.Match.group, _TOKEN_PATTERN.finditer(text.lower())):
        if expects_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif (
            expects_operand
            and token.isascii()
            and token[0].isalnum()
            and token not in PRECEDENCE
        ):
            output.append(token)
            expects_operand = False
        elif not expects_operand and token in PRECEDENCE:
            while (
                operator_stack
                and PRECEDENCE.get(operator_stack[-1], 0) >= PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif not expects_operand and token == ")" and depth:
            output.extend(iter(operator_stack.pop, "("))
            depth -= 1
        else:
            break
    if expects_operand or depth:
        raise MalformedExpression("A licence or a closing bracket is missing")
    postfix = output + operator_stack[::-1]
    for i, token in enumerate(postfix):
        if token == "with" and not PRECEDENCE.keys().isdisjoint(postfix[i - 2 : i]):
            raise MalformedExpression(
                "WITH must stand between one licence and one exception"
            )
    return postfix


def join_with_and(expressions: Iterable[Sequence[str]]) -> list[str]:
    """Deduplicate ``expressions`` and combine them with ``and`` into one postfix expression."""
    joined = []
    for postfix in dict.fromkeys(map(tuple, expressions)):
        joined += [*postfix, "and"] if joined else postfix
    return joined


def extract_license_ids(postfix: Sequence[str]) -> list[str]:
    """Return the licence identifiers in an expression, excluding exception identifiers."""
    token_pairs = zip(postfix, [*postfix[1:], None])
    return [
        token
        for token, next_token in token_pairs
        if token not in PRECEDENCE and next_token != "with"
    ]


def evaluate(postfix: Sequence[str]) -> LicenseTerms:
    """Evaluate a postfix expression to its effective licence terms.

    ``or`` selects the less restrictive operand and ``and`` the more restrictive one. ``with``
    relaxes copyleft to weak copyleft if it names a linking exception.
    """
    stack = []
    for prev_token, token in zip([None, *postfix], postfix):
        if token not in PRECEDENCE:
            family_match = _FAMILY_PATTERN.match(token)
            stack.append(
                _TERMS_BY_FAMILY[family_match[1]]
                if family_match
                else LicenseTerms.UNKNOWN
            )
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            is_relaxed = left == LicenseTerms.COPYLEFT and prev_token.startswith(
                LINKING_EXCEPTIONS
            )
            stack.append(LicenseTerms.WEAK_COPYLEFT if is_relaxed else left)
        else:
            stack.append(max(left, right) if token == "and" else min(left, right))
    return stack.pop()
