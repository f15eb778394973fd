"""Patterns for known licence sentences, and rules that map sequences of them to licences.

Patterns are matched against normalised sentences: lowercase letters, digits and single spaces, with
"licence" spelt "license". Licences are named by their SPDX identifiers.
"""

# Sentences without one of these keywords are skipped as unrelated to licensing.
LEGAL_KEYWORD_PATTERN = (
    r"licen[cs]|copyright|©|rights\s+reserved|public\s+domain|redistribut|permission|warrant"
    r"|acknowledge?ment|misrepresent|source\s+distribution|creative\s*commons|cc[- ]?(?:by|0)"
    r"|gpl|under\s+(?:the\s+)?(?:mit|bsd|apache|mpl|isc)"
)

# Sentence patterns from licence texts and notices, keyed by identifier.
CLAUSES = {
    "COPYRIGHT": r"copyright (?:c |copyright )*(?:19|20)\d\d",
    "RESERVED": "all rights reserved",
    "MIT_GRANT": "permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_NOTICE": "copyright notice and this permission notice shall be included in all copies",
    "ISC_GRANT": "permission to use copy modify and (?:or )?distribute this software for any",
    "ISC_NOTICE": "copyright notice and this permission notice appear in all copies",
    "BSD_GRANT": "redistribution and use in source and binary forms with or without modification",
    "BSD_SOURCE": "redistributions of source code must retain",
    "BSD_BINARY": "redistributions in binary form must reproduce",
    "BSD_ADVERTISING": "all advertising materials mentioning features or use of this software",
    "BSD_ENDORSE": "be used to endorse or promote products derived from this software",
    "ZLIB_GRANT": "permission is granted to anyone to use this software for any purpose",
    "ZLIB_ORIGIN": "the origin of this software must not be misrepresented",
    "ZLIB_ALTERED": "altered source versions must be plainly marked as such",
    "ZLIB_NOTICE": "this notice may not be removed or altered from any source distribution",
    "UNLICENSE_GRANT": "free and unencumbered software released into the public domain",
    "DEDICATION": "(?<!not )(?:released|placed|dedicated|is) (?:in|into|to) the public domain",
    "AS_IS": "(?:is provided|distributed on an) (?:by .{0,80} )?as is",
    "NO_WARRANTY": "without any warranty",
}

# A licence name only matches in a sentence that contains a grant and no negation.
GRANT_PATTERN = (
    r"\b(?:licensed|released|distributed|published|available|provided|offered|modify it) "
    r"(?:\w+ ){0,3}under\b|\b(?:subject to|governed by|covered by|license identifier)\b|^license\b"
    r"|^(?:the )?(?:\w+ ){1,4}license(?: mit)?(?: version \d.{0,30})?$"
)
NEGATION_PATTERN = (
    r"\b(?:not|never|no longer|isn t) (?:be |been )?"
    r"(?:licensed|released|distributed|published|available|covered|governed|subject)\b"
)

_PUBLISHER = "(?: as published by the free software foundation)?(?: either)?"
_VERSION = f"(?: license)?{_PUBLISHER}(?: version| ?v)? ?"
_GPL = "(?:(?<!lesser |library |affero )general public license|gpl)"
_LGPL = "(?:(?:lesser|library) general public license|lgpl)"
_AGPL = "(?:affero general public license|agpl)"
_CC_BY = "(?:cc by|creative commons attribution|creativecommons org licenses by)"
_NC = " (?:nc|non ?commercial)"
_SA = " (?:sa|share ?alike)"
_ND = " (?:nd|no ?deriv(?:ative)?s)"

# Licence names in grant sentences. If two match at the same position, the first listed is used.
LICENSE_NAME_PATTERNS = {
    "AGPL_3": f"{_AGPL}{_VERSION}3",
    "AGPL": _AGPL,
    "LGPL_3": f"{_LGPL}{_VERSION}3",
    "LGPL_2_1": f"{_LGPL}{_VERSION}2 1",
    "LGPL": _LGPL,
    "GPL_3": f"{_GPL}{_VERSION}3",
    "GPL_2": f"{_GPL}{_VERSION}2",
    "GPL": _GPL,
    "OR_LATER": "or later|any later version",
    "APACHE_2": f"apache(?: software)?{_VERSION}2",
    "MPL_2": f"(?:mozilla public|mpl){_VERSION}2",
    "EPL_2": f"(?:eclipse public|epl){_VERSION}2",
    "MIT": "mit(?= license| style| or | and |$)",
    "ISC": "isc(?= license| or | and |$)",
    "BSD_3": "bsd 3 clause|3 clause bsd|(?:new|modified) bsd",
    "BSD_2": "bsd 2 clause|2 clause bsd|simplified bsd",
    "UNLICENSE": "unlicense",
    "CC0": "cc0|creative commons zero",
    "CC_BY_NC_SA": f"{_CC_BY}{_NC}{_SA}",
    "CC_BY_NC_ND": f"{_CC_BY}{_NC}{_ND}",
    "CC_BY_NC": f"{_CC_BY}{_NC}",
    "CC_BY_SA": f"{_CC_BY}{_SA}",
    "CC_BY_ND": f"{_CC_BY}{_ND}",
    "CC_BY": _CC_BY,
    "VERSION_4": "4 0",
    "VERSION_3": "(?<!gpl |gpl v|license |version |v )3 0",
}

# Categories of reuse terms, from least to most restrictive.
TERMS = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)

_CREATIVE_COMMONS = {
    "BY-NC-SA": "non_commercial",
    "BY-NC-ND": "non_commercial",
    "BY-NC": "non_commercial",
    "BY-ND": "no_derivatives",
    "BY-SA": "copyleft",
    "BY": "permissive",
}
_GNU_VERSIONS = {
    "AGPL-3.0": "AGPL_3",
    "LGPL-3.0": "LGPL_3",
    "LGPL-2.1": "LGPL_2_1",
    "GPL-3.0": "GPL_3",
    "GPL-2.0": "GPL_2",
}

# (licence, terms, identifiers). The identifiers must appear consecutively in this order. Rules are
# applied from top to bottom, and each consumes the sentences it matches.
RULES = (
    (
        "BSD-4-Clause",
        "permissive",
        "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ADVERTISING BSD_ENDORSE",
    ),
    ("BSD-3-Clause", "permissive", "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ENDORSE"),
    ("BSD-2-Clause", "permissive", "BSD_GRANT BSD_SOURCE BSD_BINARY"),
    ("MIT", "permissive", "MIT_GRANT MIT_NOTICE"),
    ("MIT-0", "permissive", "MIT_GRANT AS_IS"),
    ("ISC", "permissive", "ISC_GRANT ISC_NOTICE"),
    ("0BSD", "permissive", "ISC_GRANT AS_IS"),
    ("Zlib", "permissive", "ZLIB_GRANT ZLIB_ORIGIN ZLIB_ALTERED ZLIB_NOTICE"),
    ("Unlicense", "public_domain", "UNLICENSE_GRANT DEDICATION"),
    *(
        (f"{name}-{name_suffix}", "copyleft", f"{identifier}{id_suffix}")
        for name, identifier in _GNU_VERSIONS.items()
        for name_suffix, id_suffix in (("or-later", " OR_LATER"), ("only", ""))
    ),
    *((name, "copyleft", name) for name in ("AGPL", "LGPL", "GPL")),
    ("Apache-2.0", "permissive", "APACHE_2"),
    ("MPL-2.0", "copyleft", "MPL_2"),
    ("EPL-2.0", "copyleft", "EPL_2"),
    ("MIT", "permissive", "MIT"),
    ("ISC", "permissive", "ISC"),
    ("BSD-3-Clause", "permissive", "BSD_3"),
    ("BSD-2-Clause", "permissive", "BSD_2"),
    ("Unlicense", "public_domain", "UNLICENSE"),
    ("CC0-1.0", "public_domain", "CC0"),
    *(
        (f"CC-{variant}{version}", terms, f"CC_{variant.replace('-', '_')}{id_suffix}")
        for variant, terms in _CREATIVE_COMMONS.items()
        for version, id_suffix in (
            ("-4.0", " VERSION_4"),
            ("-3.0", " VERSION_3"),
            ("", ""),
        )
    ),
    ("LicenseRef-public-domain", "public_domain", "DEDICATION"),
)

# Open licences often begin by reserving all rights, so this applies only if no rule above matched.
FALLBACK_RULE = ("LicenseRef-all-rights-reserved", "proprietary", "RESERVED")
