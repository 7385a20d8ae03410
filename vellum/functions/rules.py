"""Fixed recoding rules of the catalog, stated as data so callers may replace them."""

from __future__ import annotations

# Funding agency clean-up: (case-sensitive regular expression, preferred name),
# tried in order; the first match wins and unmatched names stay as written.
AGENCY_RULES: tuple[tuple[str, str], ...] = (
    ("National Science.*Foundation", "National Science Foundation"),
    ("Agency for.*Development", "U.S. Agency for International Development"),
    ("Institute.*of Health", "National Institutes of Health"),
    ("Institute on Aging", "National Institute on Aging"),
    ("health.*Management", "National Institute of Healthcare Management"),
    ("Heart Association", "National Heart Association"),
)

# Software licence classes: (test, argument, id, name, url, GPL-compatible flag),
# tried in order on the free-text licence; tests are case-sensitive.
SOFTWARE_LICENSE_CLASSES: tuple[tuple[str, str, int, str, str | None, str], ...] = (
    ("startswith", "MIT", 2, "MIT", "https://spdx.org/licenses/X11.html", "T"),
    ("contains", "GPL-3", 1, "GPL-3.0", "https://www.gnu.org/licenses/gpl-3.0.html", "T"),
    ("startswith", "BSD 2", 3, "BSD 2", "https://www.freebsd.org/copyright/freebsd-license/", "T"),
    ("startswith", "BSD 3", 4, "BSD 3", "https://spdx.org/licenses/BSD-3-Clause.html", "T"),
    ("startswith", "Other", 5, "Not Specified", None, "F"),
)

# Descriptions containing this word are replaced by the placeholder on export.
REDACT_WORD = "Posterior"
REDACT_PLACEHOLDER = "Posterior nonsense"
EXPORT_MAX_CHARS = 750
