"""User-agent signatures and iOS versions as built-in regex expressions.

The signature is a compact, space-free form of a user agent that groups the
same device across apps: for Android the system and model, otherwise the
first parenthesised part with noise removed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Removed from both rules: the "U;" security token, the WebView marker and language tags such as " en-us;".
NOISE = [r" U;", r"; wv", r"\s\w\w-\w\w;"]
# Extra clean-up of the default rule: version dots (a dot matches any character here), Chinese locale
# tags, spaces, encoded spaces and parentheses.
DEFAULT_REPLACEMENTS = [(r"0.0;", "0;"), (r"1.0;", "1;")]
DEFAULT_REMOVALS = ["zh-cn;", "zh-CN;", " ", "%20", "(", ")"]


def _remove_noise(text: Column) -> Column:
    for pattern in NOISE:
        text = F.regexp_replace(text, pattern, "")
    return text


def _android_signature(text: Column) -> Column:
    cleaned = _remove_noise(text)
    segment = F.regexp_extract(cleaned, r"(Android\s\d.*?/)", 1)
    system = F.regexp_extract(cleaned, r"(Android\s\d+)", 1)
    pieces = F.split(segment, ";")
    with_model = F.filter(pieces, lambda p: p.contains("/") & ~p.contains("Android"))
    model_piece = F.try_element_at(with_model, F.lit(1))
    model = F.regexp_extract(F.trim(model_piece), r"^(\S+)", 1)
    return F.when((F.trim(system) != "") & (F.coalesce(model, F.lit("")) != ""),
                  F.regexp_replace(F.concat(system, model), r"\s", ""))


def _default_signature(text: Column) -> Column:
    group = F.regexp_extract(text, r"(\(.*?\))", 1)
    s = _remove_noise(F.when(group != "", group).otherwise(text))
    for pattern, repl in DEFAULT_REPLACEMENTS:
        s = F.regexp_replace(s, pattern, repl)
    for literal in DEFAULT_REMOVALS:
        s = F.replace(s, F.lit(literal), F.lit(""))
    return s


def device_signature(ua: Column) -> Column:
    """Blank gives ''; else URL-decoded (raw text when decoding fails), then the Android or default rule."""
    decoded = F.coalesce(F.try_url_decode(ua), ua)
    android = F.when(decoded.contains("Android"), _android_signature(decoded))
    sig = F.coalesce(android, _default_signature(decoded))
    return F.when(ua.isNull() | (F.trim(ua) == ""), F.lit("")).otherwise(sig)


def ios_version(sig: Column) -> Column:
    """iOS family and version read from a signature, '' when none matches."""
    s = F.lower(sig)
    p1 = r"^(iphone|ipad);cpuiphoneos(\d*_\d*_?\d*)"
    p2 = r"^(iphone|ipad);(iphoneos|ios)(\d*\.\d*\.?\d*)"
    p3 = r"^apple.*__ios__(\d*\.\d*\.?\d*)__"
    first = F.when(s.rlike(p1), F.concat(F.regexp_extract(s, p1, 1), F.regexp_extract(s, p1, 2)))
    second = F.when(s.rlike(p2), F.concat(F.regexp_extract(s, p2, 1), F.regexp_extract(s, p2, 3)))
    third = F.when(s.rlike(p3), F.regexp_extract(s, p3, 1))
    version = (F.when(s.rlike(p1), F.regexp_extract(s, p1, 2))
               .when(s.rlike(p2), F.regexp_extract(s, p2, 3))
               .when(s.rlike(p3), F.regexp_extract(s, p3, 1)))
    out = F.coalesce(first, second, third)
    return F.when(out.isNull() | (F.coalesce(version, F.lit("")) == ""), F.lit("")).otherwise(out)
