"""Decoding of Python dict-literal texts into Spark maps.

Listing exports store ``attributes`` and ``hours`` as Python dict literals,
e.g. ``{'WiFi': "u'free'", 'Open': True}``.  A string value keeps its content
without the outer quotes, so ``"u'free'"`` decodes to ``u'free'`` and stays
different from ``'free'``; every other value is kept as its text.  Later repeats
of a key win, as in a Python dict.

Plain texts (strings without escapes, ``None``, ``True``, ``False`` and decimal
numbers) are read by Spark itself.  The few others, nested to any depth or
written in another way that Python reads, go to Python's own parser in Arrow
batches; for plain texts that call gets NULL and costs next to nothing.
"""

from __future__ import annotations

import ast
import re
import warnings
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# JSON members that hold other values are read down to this depth.
MAX_DEPTH = 12


def _nested(atom: str) -> str:
    """A value: an atom, or brackets around values that commas or colons separate.

    Every repetition is possessive, so long texts neither backtrack nor use up the stack.
    """
    value = atom
    for _ in range(MAX_DEPTH):
        value = rf"(?:{atom}|[\[({{]\s*+(?:{value}\s*+(?:[,:]\s*+|(?=[\])}}])))*+[\])}}])"
    return value


def _object(key: str, value: str, comma: str) -> str:
    """A whole text that is one pair of braces around ``key: value`` pairs."""
    return rf"^\s*+\{{\s*+(?:{key}\s*+:\s*+{value}\s*+(?:{comma}|(?=\}})))*+\}}\s*+$"


# A string literal without escapes, and a bare value.
_STRING = r"""(?:[uUrR]?+(?:'[^'\\\n\r\x00]*+'|"[^"\\\n\r\x00]*+"))"""
_BARE = r"(?:None|True|False|-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+)"
_GAP = r"[ \t\n\f\r]*+"

#: Texts that need no Python: one dict of strings and bare values.
PLAIN_DICT = rf"^[ \t]*+\{{{_GAP}(?:{_STRING}{_GAP}:{_GAP}(?:{_STRING}|{_BARE}){_GAP}(?:,{_GAP}|(?=\}})))*+\}}[ \t]*+$"
# The same pair with the key and the value captured, for extraction.
PAIR_CAPTURE = rf"({_STRING}){_GAP}:{_GAP}({_STRING}|{_BARE})"

_STRING_BODY = r"""(?s)^[uUrR]?['"](.*)['"]$"""

# The same for JSON texts.
_JSON_STRING = r'(?:"[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*+)*+")'
_JSON_BARE = r"(?:null|true|false|-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)"
_JSON_VALUE = _nested(f"(?:{_JSON_STRING}|{_JSON_BARE})")
JSON_OBJECT = _object(_JSON_STRING, _JSON_VALUE, r",\s*+(?!\})")
JSON_PAIR_CAPTURE = rf"({_JSON_STRING})\s*+:\s*+({_JSON_VALUE})"

# Pieces of a string body: plain text, a surrogate pair, a coded character, another escape.
_PIECE = (r"(?s)[^\\]++|\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}|\\x[0-9a-fA-F]{2}"
          r"|\\u[0-9a-fA-F]{4}|\\U[0-9a-fA-F]{8}|\\[0-7]{1,3}|\\.|\\")
_SHORT_ESCAPES = {"n": "\n", "t": "\t", "r": "\r", "b": "\b", "f": "\f", "a": "\a", "v": "\v",
                  "'": "'", '"': '"', "\\": "\\"}


def _unescape(body: Column, more: dict[str, str] | None = None) -> Column:
    """Undo the backslash escapes of a string body; unknown ones and lone surrogates stay as they are."""
    short = F.create_map(*(F.lit(x) for pair in {**_SHORT_ESCAPES, **(more or {})}.items() for x in pair))

    def text(piece: Column) -> Column:
        code = F.when(piece.rlike(r"^\\[0-7]"), F.conv(F.substring(piece, 2, 3), 8, 16)) \
            .otherwise(F.substring(piece, 3, 8))
        code = F.lpad(code, 8, "0")
        is_character = code.rlike("^(?:0000(?![dD][89a-fA-F])|000[1-9a-fA-F]|0010)")
        pair = F.concat(F.substring(piece, 3, 4), F.substring(piece, 9, 4))
        return (F.when(~piece.startswith("\\"), piece)
                .when(piece.rlike(r"^\\u.{4}\\u"), F.decode(F.unhex(pair), "UTF-16BE"))
                .when(piece.rlike(r"^\\(?:[0-7]|[xuU][0-9a-fA-F]{2})"),
                      F.when(is_character, F.decode(F.unhex(code), "UTF-32")).otherwise(piece))
                .otherwise(F.coalesce(F.try_element_at(short, F.substring(piece, 2, 1)), piece)))

    return F.array_join(F.transform(F.regexp_extract_all(body, F.lit(_PIECE), F.lit(0)), text), "")


def literal_text(token: Column) -> Column:
    """Text of one literal token: string content, or the bare word itself.

    Tokens come from ``PAIR_CAPTURE``, so a token whose first or second
    character is a quote is a string literal.
    """
    return F.when(token.rlike("""^[uUrR]?['"]"""), F.regexp_extract(token, _STRING_BODY, 1)).otherwise(token)


def _fold(text: Column, pair: str, key: Callable[[Column], Column], value: Callable[[Column], Column]) -> Column:
    """The pairs of a text as a map; a key seen again replaces the earlier entry."""
    entries = F.arrays_zip(F.regexp_extract_all(text, F.lit(pair), F.lit(1)).alias("k"),
                           F.regexp_extract_all(text, F.lit(pair), F.lit(2)).alias("v"))
    return F.aggregate(
        entries, F.create_map().cast("map<string,string>"),
        lambda acc, e: F.map_concat(F.map_filter(acc, lambda k, _v: k != key(e.getField("k"))),
                                    F.create_map(key(e.getField("k")), value(e.getField("v")))))


def read_dict_literal(text: str) -> dict[str, str] | None:
    """The pairs of a text that Python reads as a dict literal, else None."""
    text = text.lstrip(" \t")
    try:
        with warnings.catch_warnings():
            warnings.simplefilter("ignore")
            tree = ast.parse(text, mode="eval").body
            ast.literal_eval(tree)
    except (SyntaxError, ValueError, TypeError, MemoryError, RecursionError):
        return None
    if not isinstance(tree, ast.Dict):
        return None
    source = text.encode()
    lines = [0, *(m.end() for m in re.finditer(rb"\r\n|\r|\n", source))]

    def content(node: ast.expr) -> str:
        if isinstance(node, ast.Constant) and isinstance(node.value, str):
            # Escaped halves of a character become one; a lone half is no text.
            return node.value.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
        return source[lines[node.lineno - 1] + node.col_offset:lines[node.end_lineno - 1] + node.end_col_offset].decode()

    return {content(k): content(v) for k, v in zip(tree.keys, tree.values)}


@F.pandas_udf(T.MapType(T.StringType(), T.StringType()))
def _read_by_python(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: None if t is None else read_dict_literal(t)).astype(object)


def decode_dict_literal(text: Column) -> Column:
    """``map<string,string>`` of a dict-literal text; NULL when NULL or unreadable."""
    plain = text.rlike(PLAIN_DICT)
    return F.when(plain, _fold(text, PAIR_CAPTURE, literal_text, literal_text)).otherwise(_read_by_python(F.when(~plain, text)))


def is_dict_literal(text: Column) -> Column:
    """True when the text reads as a dict literal; NULL text counts as readable."""
    plain = text.rlike(PLAIN_DICT)
    return text.isNull() | plain | _read_by_python(F.when(~plain, text)).isNotNull()


def _json_text(token: Column) -> Column:
    """Content of a JSON string; any other value without the blanks between its parts."""
    body = F.regexp_extract(token, _STRING_BODY, 1)
    return (F.when(~token.startswith('"'), F.regexp_replace(token, rf"({_JSON_STRING})|\s++", "$1"))
            .when(F.contains(body, F.lit("\\")), _unescape(body, {"/": "/"}))
            .otherwise(body))


def decode_quote_swapped_json(text: Column) -> tuple[Column, Column]:
    """Swap every ``'`` for ``"`` and read the result as one JSON object.

    Returns ``(parsed, map)``.  String members keep their content; other
    members (true, null, numbers, objects) keep their compact JSON text.
    """
    swapped = F.replace(text, F.lit("'"), F.lit('"'))
    values = F.regexp_extract_all(swapped, F.lit(JSON_PAIR_CAPTURE), F.lit(2))
    nested_ok = F.forall(values, lambda v: ~v.rlike(r"^[\[({]") | F.try_parse_json(v).isNotNull())
    parsed = F.when(swapped.rlike(JSON_OBJECT), nested_ok).otherwise(F.lit(False))
    return parsed, F.when(parsed, _fold(swapped, JSON_PAIR_CAPTURE, _json_text, _json_text))
