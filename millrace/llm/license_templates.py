"""Text templates for detecting common licences."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One wording of a licence statement. A match must include all ``key_words``: the licence name and version.

    A paragraph that does not name its licence needs no keywords. If it differs from a related licence only by
    an extra clause, a match must include at least one of ``marks``, that clause's marker words.
    """

    license: str
    family: str
    key_words: str
    text: str
    marks: str = ""


# The operative paragraphs of the short licences, and the standard file headers of the long ones.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution."""
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at"""
_UNLICENSE = "This is free and unencumbered software released into the public domain."
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

# GNU licences as (identifier, name qualifier, version).
_GNU_LICENSES = [
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
]

# Creative Commons licences as (short name, full name, family).
_CC_LICENSES = [
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
]
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# "All rights reserved" notices in English, German, French and Spanish.
_RIGHTS_RESERVED_NOTICES = (
    "All rights reserved",
    "Alle Rechte vorbehalten",
    "Tous droits réservés",
    "Todos los derechos reservados",
)


def _named_template(
    identifier: str, family: str, name: str, version: str
) -> LicenseTemplate:
    return LicenseTemplate(
        identifier,
        family,
        f"{name} {version}",
        f"under the {name} License, Version {version}",
    )


def _gnu_templates(
    identifier: str, qualifier: str, version: str
) -> list[LicenseTemplate]:
    name = f"GNU {qualifier} General Public License"
    short_name = identifier.split("-")[0]
    return [
        LicenseTemplate(
            identifier,
            "copyleft",
            f"GNU {qualifier} {version}",
            _GNU.format(name=name, version=version),
        ),
        LicenseTemplate(
            identifier,
            "copyleft",
            f"GNU {qualifier} {version}",
            f"under the {name}, version {version}",
        ),
        LicenseTemplate(
            identifier,
            "copyleft",
            f"{short_name} {version}",
            f"licensed under the {short_name} {version}",
        ),
        LicenseTemplate(
            identifier,
            "copyleft",
            f"{short_name}v{version}",
            f"under {short_name}v{version}",
        ),
        LicenseTemplate(
            identifier,
            "copyleft",
            f"{short_name}v{version}",
            f"under the GNU {short_name}v{version}",
        ),
    ]


def _cc_templates(
    short_name: str, full_name: str, family: str, version: str
) -> list[LicenseTemplate]:
    identifier = f"CC-{short_name}-{version}"
    url = f"creativecommons.org/licenses/{short_name}/{version}"
    return [
        LicenseTemplate(identifier, family, identifier, f"under {identifier}"),
        LicenseTemplate(
            identifier,
            family,
            f"Commons {full_name} {version}",
            f"under a Creative Commons {full_name} {version}",
        ),
        LicenseTemplate(identifier, family, url, url),
    ]


_PROSE_TEMPLATES = [
    LicenseTemplate("MIT", "permissive", "", _MIT),
    LicenseTemplate("MIT", "permissive", "MIT License", "under the MIT License"),
    LicenseTemplate("ISC", "permissive", "", _ISC),
    LicenseTemplate("ISC", "permissive", "ISC License", "under the ISC License"),
    LicenseTemplate("BSD-2-Clause", "permissive", "", _BSD),
    LicenseTemplate(
        "BSD-2-Clause", "permissive", "BSD 2", "under the BSD 2-Clause License"
    ),
    LicenseTemplate(
        "BSD-3-Clause",
        "permissive",
        "",
        f"{_BSD} {_BSD_THIRD_CLAUSE}",
        "endorse promote derived",
    ),
    LicenseTemplate(
        "BSD-3-Clause", "permissive", "BSD 3", "under the BSD 3-Clause License"
    ),
    LicenseTemplate("Apache-2.0", "permissive", "Apache 2", _APACHE),
    LicenseTemplate(
        "Apache-2.0", "permissive", "Apache 2", "under the Apache License, Version 2.0"
    ),
    LicenseTemplate(
        "Apache-2.0", "permissive", "Apache 2", "under the Apache 2.0 License"
    ),
    LicenseTemplate("MPL-2.0", "copyleft", "Mozilla 2", _MOZILLA),
    LicenseTemplate(
        "MPL-2.0", "copyleft", "Mozilla 2", "under the Mozilla Public License 2.0"
    ),
    _named_template("BSL-1.0", "permissive", "Boost Software", "1.0"),
    *(
        _named_template(f"EPL-{version}", "copyleft", "Eclipse Public", version)
        for version in ("1.0", "2.0")
    ),
    *(
        _named_template(
            f"GFDL-{version}", "copyleft", "GNU Free Documentation", version
        )
        for version in ("1.2", "1.3")
    ),
    *(template for entry in _GNU_LICENSES for template in _gnu_templates(*entry)),
    *(
        t
        for entry in _CC_LICENSES
        for version in _CC_VERSIONS
        for t in _cc_templates(*entry, version)
    ),
    LicenseTemplate("CC0-1.0", "public domain", "CC0", "under CC0 1.0"),
    LicenseTemplate("Unlicense", "public domain", "unencumbered", _UNLICENSE),
]
_FAMILIES = {template.license: template.family for template in _PROSE_TEMPLATES}


def _tag_template(name: str, tag: str, keyword: str) -> LicenseTemplate:
    return LicenseTemplate(name, _FAMILIES[name], f"{keyword} {name}", f"{tag}: {name}")


# The plain "License" tag only matches versioned names, since "license" and "MIT" also co-occur in ordinary prose.
_TAG_TEMPLATES = [
    *(_tag_template(name, "SPDX-License-Identifier", "SPDX") for name in _FAMILIES),
    *(_tag_template(name, "License", "License") for name in _FAMILIES if "-" in name),
]

TEMPLATES = (
    *_PROSE_TEMPLATES,
    *_TAG_TEMPLATES,
    *(
        LicenseTemplate("All-Rights-Reserved", "restricted", text, text)
        for text in _RIGHTS_RESERVED_NOTICES
    ),
)
