"""Text templates for detecting common licenses: titles, notices, short statements and tags."""

from __future__ import annotations

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "noncommercial",
    "proprietary",
)


class LicenseTemplate(NamedTuple):
    """One text variant of a license. `license` is the SPDX identifier, if there is one.

    A template with `is_tag` set only locates a key-value tag. The actual licenses are then parsed from the tag's value.
    """

    license: str
    category: str
    text: str
    is_tag: bool = False


# Identifier, category, and the names that complete "Licensed under ...".
_SOFTWARE_LICENSES = [
    ("MIT", "permissive", ["the MIT License"]),
    ("MIT-0", "permissive", ["the MIT No Attribution License"]),
    ("ISC", "permissive", ["the ISC License"]),
    ("BSD-2-Clause", "permissive", ["the BSD 2-Clause License"]),
    ("BSD-3-Clause", "permissive", ["the BSD 3-Clause License"]),
    (
        "Apache-2.0",
        "permissive",
        ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    ),
    ("MPL-2.0", "copyleft", ["the Mozilla Public License, version 2.0"]),
    ("LGPL-2.1", "copyleft", ["the GNU Lesser General Public License, version 2.1"]),
    ("LGPL-3.0", "copyleft", ["the GNU Lesser General Public License, version 3"]),
    ("GPL-2.0", "copyleft", ["the GNU General Public License, version 2"]),
    ("GPL-3.0", "copyleft", ["the GNU General Public License, version 3"]),
    ("AGPL-3.0", "copyleft", ["the GNU Affero General Public License, version 3"]),
    ("CC0-1.0", "public_domain", ["CC0 1.0"]),
    ("Unlicense", "public_domain", ["the Unlicense"]),
]

# Common abbreviations mapped to their SPDX identifiers.
SHORT_NAMES = {
    "GPLv2": "GPL-2.0",
    "GPLv3": "GPL-3.0",
    "LGPLv2.1": "LGPL-2.1",
    "LGPLv3": "LGPL-3.0",
    "AGPLv3": "AGPL-3.0",
    "CC0": "CC0-1.0",
}

# Titles of the full license texts.
_TITLES = {
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "MPL-2.0": "Mozilla Public License Version 2.0",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    "CC0-1.0": "CC0 1.0 Universal",
}

# Abbreviation, category and full name of each Creative Commons license.
_CREATIVE_COMMONS = [
    ("BY", "permissive", "Attribution"),
    ("BY-SA", "copyleft", "Attribution-ShareAlike"),
    ("BY-ND", "no_derivatives", "Attribution-NoDerivatives"),
    ("BY-NC", "noncommercial", "Attribution-NonCommercial"),
    ("BY-NC-SA", "noncommercial", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "noncommercial", "Attribution-NonCommercial-NoDerivatives"),
]

# Standard permission notices that the licenses ask authors to include in a work.
_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
    "License as published by the Free Software Foundation, either version {} of the License, or (at your option) any "
    "later version."
)
_BSD_NOTICE = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
_NOTICES = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: "
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
    "the Software.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "BSD-2-Clause": _BSD_NOTICE,
    "BSD-3-Clause": f"{_BSD_NOTICE} Neither the name of the copyright holder nor the names of its contributors may be used to "
    "endorse or promote products derived from this software without specific prior written permission.",
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
    "compliance with the License. You may obtain a copy of the License at",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
    "MPL was not distributed with this file, You can obtain one at",
    "LGPL-2.1": _GNU_NOTICE.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_NOTICE.format("Lesser General", "3"),
    "GPL-2.0": _GNU_NOTICE.format("General", "2"),
    "GPL-3.0": _GNU_NOTICE.format("General", "3"),
    "AGPL-3.0": _GNU_NOTICE.format("Affero General", "3"),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

_NAMED_LICENSES = _SOFTWARE_LICENSES + [
    (
        f"CC-{abbreviation}-{version}",
        category,
        [f"CC {abbreviation} {version}", f"a Creative Commons {name} {version}"],
    )
    for abbreviation, category, name in _CREATIVE_COMMONS
    for version in ("3.0", "4.0")
]

_CATEGORY_BY_LICENSE = {key: category for key, category, _ in _NAMED_LICENSES}
_IDENTIFIERS = {key: key for key in _CATEGORY_BY_LICENSE} | SHORT_NAMES
_LICENSE_NAME_PAIRS = [
    (key, name) for key, _, names in _NAMED_LICENSES for name in names
]
_LICENSE_NAME_PAIRS += [
    (key, name)
    for name, key in _IDENTIFIERS.items()
    if not name.startswith(("CC-", "CC0-"))
]
_LICENSE_NAME_PAIRS += [(key, f"the {name}") for name, key in SHORT_NAMES.items()]

ALL_RIGHTS_RESERVED = LicenseTemplate(
    "All-Rights-Reserved", "proprietary", "All rights reserved."
)

TEMPLATES = (
    *(
        LicenseTemplate(key, _CATEGORY_BY_LICENSE[key], f"Licensed under {name}")
        for key, name in _LICENSE_NAME_PAIRS
    ),
    *(
        LicenseTemplate(key, _CATEGORY_BY_LICENSE[key], text)
        for texts in (_NOTICES, _TITLES)
        for key, text in texts.items()
    ),
    *(
        LicenseTemplate(key, _CATEGORY_BY_LICENSE[key], f"License: {name}", is_tag=True)
        for name, key in _IDENTIFIERS.items()
    ),
    LicenseTemplate("MIT", "permissive", "SPDX-License-Identifier: MIT", is_tag=True),
    ALL_RIGHTS_RESERVED,
)
