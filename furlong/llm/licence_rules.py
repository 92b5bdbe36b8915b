"""Normalisation rules, sentence patterns and licence rules used by the licence scanner.

Patterns match normalised sentences: lowercase alphanumeric tokens separated by single spaces.
"""

from __future__ import annotations

from typing import NamedTuple

PUBLIC_DOMAIN = "public_domain"
PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"
UNKNOWN, NONE = "unknown", "none"

# Ordered from least to most restrictive. A document takes the class of its most restrictive licence.
LICENCE_CLASSES = (NONE, PUBLIC_DOMAIN, PERMISSIVE, UNKNOWN, COPYLEFT, RESTRICTED)

# Prefilter: every known sentence contains one of these keywords, so all other sentences are skipped.
KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "permission",
    "warrant",
    "redistribut",
    "domain",
    "gpl",
    "commons",
    "cc by",
    "cc-by",
    "cc0",
    "advertising",
    "misrepresented",
    "liable",
    "altered",
    "ed under",
    "available under",
)

_LICENSED_UNDER_PATTERN = r"(?<!not |never |longer )(?:licensed|modify it|redistribute it) under (?:the |an? )?"
_SPDX_PREFIX = "spdx license identifier "

# Licences recognised by name alone, mapped to (licence class, name pattern).
NAMED_LICENCES = {
    "0BSD": (PERMISSIVE, "0bsd"),
    "Artistic-2.0": (PERMISSIVE, "artistic (?:license )?2"),
    "BSL-1.0": (PERMISSIVE, "boost software license|bsl 1 0"),
    "CDDL": (COPYLEFT, "common development and distribution license|cddl"),
    "EPL-1.0": (COPYLEFT, "(?:eclipse public license|epl) 1"),
    "EPL-2.0": (COPYLEFT, "(?:eclipse public license|epl) 2"),
    "EUPL": (COPYLEFT, "european union public license|eupl"),
    "GFDL": (COPYLEFT, "(?:gnu )?free documentation license|gfdl"),
    "ODbL-1.0": (COPYLEFT, "open database license|odbl"),
    "Unlicense": (PUBLIC_DOMAIN, "unlicense"),
    "Zlib": (PERMISSIVE, "zlib"),
}

_LICENCE_NAME_PATTERN = "|".join(
    [
        "apache",
        "mit",
        "expat",
        "isc",
        "(?:[23] clause |new |modified |revised |simplified )?bsd",
        "[al]?gpl",
        "mozilla public license",
        "mpl",
        "cc by",
        "cc0",
        *(name_pattern for _, name_pattern in NAMED_LICENCES.values()),
    ]
)

# Matches the separator in a multi-licence grant: a conjunction, or the last token of the previous licence name.
_LIST_SEPARATOR_PATTERN = rf"\b(and|or|mit|isc|\d 0|later) (?:under )?(?=(?:the |an? )?(?:{_LICENCE_NAME_PATTERN})\b)(?<=(?:{_LICENSED_UNDER_PATTERN}|{_SPDX_PREFIX}).{{1,200}})"

# (pattern, replacement) pairs that map equivalent phrases to a canonical form, applied in order.
NORMALISATION_RULES = (
    (r"\blicenc(e[ds]?)\b", "licens$1"),
    (
        r"\b(?:released|distributed|published|provided|available|offered|covered|shared) under\b",
        "licensed under",
    ),
    (r"\bunder the terms (?:and conditions )?of\b", "under"),
    (r"\bunder (?:either|both)(?: of)?\b", "under"),
    (r"\b(?:gnu )?affero general public license\b", "agpl"),
    (r"\b(?:gnu )?(?:lesser|library) general public license\b", "lgpl"),
    (r"\b(?:gnu )?general public license\b", "gpl"),
    (r"\b(?:gnu )?([al]?gpl)(?: \1)?(?: license)?(?=v?\d|\b)", "$1 "),
    (r" +(?:version |ver |v ?)?(?=\d)", " "),
    (r"\bcreativecommons org licenses by\b", "licensed under cc by"),
    (r"\bcreativecommons org publicdomain zero\b", "licensed under cc0"),
    (r"\bcreative commons\b", "cc"),
    (r"\bcc zero\b", "cc0"),
    (r"\bcc attribution\b", "cc by"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?deriv(?:s|atives)\b", "nd"),
    (r"  +", " "),
    (_LIST_SEPARATOR_PATTERN, "$1 licensed under "),
)


def _grant_pattern(name_pattern: str) -> str:
    """Build a regex that matches statements granting the named licence."""
    return f"(?:{_LICENSED_UNDER_PATTERN}|governed by (?:the |an? )?|{_SPDX_PREFIX}|^license )(?:{name_pattern})"


def _gnu_grant_pattern(name: str, version: str) -> str:
    return _grant_pattern(
        f"{name}(?: as published by the free software foundation)?(?: either)? {version}"
    )


def _grant_identifier(licence: str) -> str:
    return f"GRANT_OF_{licence.upper().replace('-', '_').replace('.', '_')}"


# Maps sentence identifiers to patterns. Order matters: matches are replaced by their identifier before the next pattern runs.
SENTENCE_PATTERNS = {
    "APACHE_2_GRANT": _grant_pattern("apache (?:software )?(?:license )?2"),
    "APACHE_GRANT": _grant_pattern("apache"),
    "APACHE_COPY": "you may obtain a copy of the license at",
    "APACHE_AS_IS": "unless required by applicable law or agreed to in writing",
    "APACHE_SEE": "see the license for the specific language governing permissions",
    "MIT_GRANT": _grant_pattern("mit|expat"),
    "MIT_PERMISSION": "permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_NOTICE": "the above copyright notice and this permission notice shall be included",
    "AS_IS": "software is provided (?:by .{1,80}? )?as is",
    "NOT_LIABLE": "in no event (?:shall|will) .{1,120}? be (?:held )?liable",
    "BSD_3_GRANT": _grant_pattern(
        "bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd"
    ),
    "BSD_2_GRANT": _grant_pattern("bsd 2 clause|2 clause bsd|simplified bsd"),
    "BSD_GRANT": _grant_pattern("bsd"),
    "BSD_PERMISSION": "redistribution and use in source and binary forms with or without modification are permitted",
    "BSD_SOURCE": "redistributions of source code must retain the above copyright notice",
    "BSD_BINARY": "redistributions in binary form must reproduce the above copyright notice",
    "BSD_ADVERTISING": "all advertising materials mentioning features or use of this software",
    "BSD_ENDORSEMENT": "be used to endorse or promote products derived from this software",
    "ISC_GRANT": _grant_pattern("isc"),
    "ISC_PERMISSION": "permission to use copy modify and (?:or )?distribute this software for any purpose with or",
    "ZLIB_PERMISSION": "permission is granted to anyone to use this software for any purpose",
    "ZLIB_ORIGIN": "the origin of this software must not be misrepresented",
    "ZLIB_ALTERED": "altered source versions must be plainly marked as such",
    "AGPL_3_GRANT": _gnu_grant_pattern("agpl", "3"),
    "LGPL_3_GRANT": _gnu_grant_pattern("lgpl", "3"),
    "LGPL_2_1_GRANT": _gnu_grant_pattern("lgpl", "2 1"),
    "GPL_3_GRANT": _gnu_grant_pattern("gpl", "3"),
    "GPL_2_GRANT": _gnu_grant_pattern("gpl", "2"),
    "AGPL_GRANT": _grant_pattern("agpl"),
    "LGPL_GRANT": _grant_pattern("lgpl"),
    "GPL_GRANT": _grant_pattern("gpl"),
    "OR_LATER": "or (?:at your option )?any later version|(?<=_GRANT |_GRANT 0 )or later",
    "GNU_NO_WARRANTY": "distributed in the hope that it will be useful but without any warranty",
    "GNU_SEE": "see the [al]?gpl for more details",
    "GNU_COPY": "you should have received a copy of the [al]?gpl",
    "MPL_2_GRANT": _grant_pattern("(?:mozilla public license|mpl) 2")
    + "|subject to the terms of the mozilla public license 2",
    "CC_BY_NC_SA_GRANT": _grant_pattern("cc by nc sa"),
    "CC_BY_NC_ND_GRANT": _grant_pattern("cc by nc nd"),
    "CC_BY_NC_GRANT": _grant_pattern("cc by nc"),
    "CC_BY_SA_GRANT": _grant_pattern("cc by sa"),
    "CC_BY_ND_GRANT": _grant_pattern("cc by nd"),
    "CC_BY_GRANT": _grant_pattern("cc by"),
    "CC_VERSION_4": "(?<=_GRANT )4 0",
    "CC_VERSION_3": "(?<=_GRANT )3 0",
    "CC0_GRANT": _grant_pattern("cc0"),
    **{
        _grant_identifier(licence): _grant_pattern(name_pattern)
        for licence, (_, name_pattern) in NAMED_LICENCES.items()
    },
    "UNLICENSE": "this is free and unencumbered software released into the public domain",
    "DEDICATION": "(?<!not )(?:dedicated to|released into|placed in(?:to)?|work is in) the public domain",
    "OTHER_GRANT": f"{_LICENSED_UNDER_PATTERN}(?:[a-z0-9]+ ){{1,6}}?(?<! the | this )license|{_SPDX_PREFIX}[a-z0-9]+",
    "ALL_RIGHTS_RESERVED": "all rights reserved",
    "COPYRIGHT": r"copyright (?:c )?\d{4}",
}


class LicenceRule(NamedTuple):
    """Matches a licence by a sequence of consecutive sentence identifiers. A trailing ``?`` marks one as optional."""

    licence: str
    licence_class: str
    sentences: str


def _gnu_rules(licence: str, grant_id: str) -> list[LicenceRule]:
    notice = "GNU_NO_WARRANTY? GNU_SEE? GNU_COPY?"
    return [
        LicenceRule(f"{licence}-or-later", COPYLEFT, f"{grant_id} OR_LATER {notice}"),
        LicenceRule(f"{licence}-only", COPYLEFT, f"{grant_id} {notice}"),
    ]


def _creative_commons_rules(licence: str, licence_class: str) -> list[LicenceRule]:
    grant_id = f"{licence.replace('-', '_')}_GRANT"
    return [
        LicenceRule(f"{licence}-4.0", licence_class, f"{grant_id} CC_VERSION_4"),
        LicenceRule(f"{licence}-3.0", licence_class, f"{grant_id} CC_VERSION_3"),
        LicenceRule(licence, licence_class, grant_id),
    ]


# Some full licence texts start with "All rights reserved", which must not be reported as a separate licence.
_BSD_OPENING = "ALL_RIGHTS_RESERVED? BSD_PERMISSION BSD_SOURCE BSD_BINARY"

# Rules are applied in order, and each consumes the sentences it matches.
RULES = (
    LicenceRule(
        "BSD-4-Clause",
        PERMISSIVE,
        f"{_BSD_OPENING} BSD_ADVERTISING BSD_ENDORSEMENT AS_IS? NOT_LIABLE?",
    ),
    LicenceRule(
        "BSD-3-Clause", PERMISSIVE, f"{_BSD_OPENING} BSD_ENDORSEMENT AS_IS? NOT_LIABLE?"
    ),
    LicenceRule("BSD-2-Clause", PERMISSIVE, f"{_BSD_OPENING} AS_IS NOT_LIABLE?"),
    LicenceRule("BSD-3-Clause", PERMISSIVE, "BSD_3_GRANT"),
    LicenceRule("BSD-2-Clause", PERMISSIVE, "BSD_2_GRANT"),
    LicenceRule("BSD", PERMISSIVE, "ALL_RIGHTS_RESERVED? BSD_GRANT"),
    LicenceRule(
        "MIT",
        PERMISSIVE,
        "ALL_RIGHTS_RESERVED? MIT_PERMISSION MIT_NOTICE AS_IS? NOT_LIABLE?",
    ),
    LicenceRule("MIT", PERMISSIVE, "MIT_GRANT"),
    LicenceRule("ISC", PERMISSIVE, "ISC_PERMISSION AS_IS? NOT_LIABLE?"),
    LicenceRule("ISC", PERMISSIVE, "ISC_GRANT"),
    LicenceRule("Zlib", PERMISSIVE, "ZLIB_PERMISSION ZLIB_ORIGIN ZLIB_ALTERED"),
    LicenceRule(
        "Apache-2.0",
        PERMISSIVE,
        "ALL_RIGHTS_RESERVED? APACHE_2_GRANT APACHE_COPY APACHE_AS_IS? APACHE_SEE?",
    ),
    LicenceRule("Apache-2.0", PERMISSIVE, "APACHE_2_GRANT"),
    LicenceRule("Apache", PERMISSIVE, "APACHE_GRANT"),
    *_gnu_rules("AGPL-3.0", "AGPL_3_GRANT"),
    *_gnu_rules("LGPL-3.0", "LGPL_3_GRANT"),
    *_gnu_rules("LGPL-2.1", "LGPL_2_1_GRANT"),
    *_gnu_rules("GPL-3.0", "GPL_3_GRANT"),
    *_gnu_rules("GPL-2.0", "GPL_2_GRANT"),
    LicenceRule("AGPL", COPYLEFT, "AGPL_GRANT"),
    LicenceRule("LGPL", COPYLEFT, "LGPL_GRANT"),
    LicenceRule("GPL", COPYLEFT, "GPL_GRANT"),
    LicenceRule("MPL-2.0", COPYLEFT, "MPL_2_GRANT"),
    *_creative_commons_rules("CC-BY-NC-SA", RESTRICTED),
    *_creative_commons_rules("CC-BY-NC-ND", RESTRICTED),
    *_creative_commons_rules("CC-BY-NC", RESTRICTED),
    *_creative_commons_rules("CC-BY-ND", RESTRICTED),
    *_creative_commons_rules("CC-BY-SA", COPYLEFT),
    *_creative_commons_rules("CC-BY", PERMISSIVE),
    LicenceRule("CC0-1.0", PUBLIC_DOMAIN, "CC0_GRANT"),
    *(
        LicenceRule(licence, licence_class, _grant_identifier(licence))
        for licence, (licence_class, _) in NAMED_LICENCES.items()
    ),
    LicenceRule("Unlicense", PUBLIC_DOMAIN, "UNLICENSE"),
    LicenceRule("Public-Domain", PUBLIC_DOMAIN, "DEDICATION"),
    LicenceRule("All-Rights-Reserved", RESTRICTED, "ALL_RIGHTS_RESERVED"),
    LicenceRule("Unknown", UNKNOWN, "OTHER_GRANT"),
    LicenceRule("Unknown", UNKNOWN, "BSD_PERMISSION"),
    LicenceRule("Unknown", UNKNOWN, "MIT_PERMISSION"),
    LicenceRule("Unknown", UNKNOWN, "ZLIB_PERMISSION"),
)
