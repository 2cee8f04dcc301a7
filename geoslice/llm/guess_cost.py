"""How many guesses a password takes: the cheapest way to write it as guessable parts.

A value is cut into common words, dates, repeats, keyboard walks and brute-force
spans so that the product of the parts' guesses is smallest.  Costs are decimal
logarithms.  A placeholder such as ``changeme`` costs little, a real secret much.
"""

from __future__ import annotations

import math
import re

# Words people build passwords and placeholders from, most used first.
COMMON_WORDS = (
    "password passwd secret token admin root user login welcome letmein master default guest test testing "
    "example sample demo changeme change your the and for with this that from none null true false required "
    "optional string value here enter insert placeholder redacted hidden unknown invalid valid undefined "
    "dragon monkey shadow sunshine princess football baseball superman batman freedom whatever trustno "
    "love hello summer winter spring autumn monday friday january july october december computer internet "
    "server database access private public key api auth bearer account service client system manager "
    "qwerty abc iloveyou michael jordan jennifer charlie thomas daniel jessica ashley andrew matthew "
    "orange banana cheese cookie pepper ginger silver golden purple yellow green black white").split()
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
LOOKALIKES = str.maketrans("@401357$", "aaoiest" + "s")
DATE = re.compile(r"(?:(?:19|20)\d\d([-/._]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])"
                  r"|(?:0[1-9]|[12]\d|3[01])([-/._]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d|(?:19|20)\d\d)")

_RANK = {w: math.log10(i + 2) for i, w in enumerate(COMMON_WORDS)}
_LONGEST = max(map(len, COMMON_WORDS))
_STEPS = {a + b for row in KEY_ROWS for a, b in [*zip(row, row[1:]), *zip(row[1:], row)]}
# Guesses for one more part, so that many small parts don't undercut one span.
_PART = 0.6


def _alphabet(c: str) -> float:
    return math.log10(10 if c.isdigit() else 26 if c.islower() else 26 if c.isupper() else 33)


def guess_cost(value: str) -> float:
    """Decimal logarithm of the guesses that ``value`` takes; 0 for an empty one.

    Time grows in proportion to the length: words, dates and repeated units have
    bounded lengths, and runs of any length are carried forward from their start.
    """
    low, n = value.lower(), len(value)
    plain = low.translate(LOOKALIKES) if len(low) == n else low
    if len(low) != n:  # a letter whose lower case is longer
        low = plain = value
    best = [0.0] * (n + 1)
    brute = 0.0      # cheapest cost of ending here inside a brute-force span
    walk_start = 0   # where the keyboard walk that ends here began
    same = [0] * 9   # per unit length, how far the text repeats itself up to here
    dates = {}
    for m in DATE.finditer(low):
        dates.setdefault(m.end(), []).append((m.start(), 4.6 if m.end() - m.start() > 4 else 2.1))
    for end in range(1, n + 1):
        c = value[end - 1]
        brute = min(brute, best[end - 1] + _PART) + _alphabet(c)
        cost = brute
        for size in range(3, min(_LONGEST, end) + 1):
            word = plain[end - size:end]
            rank = _RANK.get(word)
            if rank is not None:
                varied = 0.3 * (low[end - size:end] != word) + 0.3 * (value[end - size:end] != low[end - size:end])
                cost = min(cost, best[end - size] + rank + varied + _PART)
        if end > 1 and low[end - 2:end] not in _STEPS:
            walk_start = end - 1
        if end - walk_start >= 3:
            cost = min(cost, best[walk_start] + 1.7 + math.log10(end - walk_start) + _PART)
        for start, guesses in dates.get(end, ()):
            cost = min(cost, best[start] + guesses + _PART)
        for unit in range(1, min(8, end - 1) + 1):
            same[unit] = same[unit] + 1 if low[end - 1] == low[end - 1 - unit] else 0
            if same[unit] >= max(unit, 2):
                # The unit is paid once; each further copy only adds to their number.
                cost = min(cost, best[end - same[unit]] + math.log10(same[unit] / unit + 1) + _PART)
        best[end] = cost
    return best[n]
