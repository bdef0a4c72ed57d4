"""Standard notices, titles, tags and one-line statements for common licences, keyed by SPDX identifier."""

from __future__ import annotations

_MIT_TERMS = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.
"""
_ISC_TERMS = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
"""
_APACHE_NOTICE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
"""
_APACHE_TITLE = "Apache License Version 2.0, January 2004"
_BSD_TERMS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
_MOZILLA_NOTICE = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_MOZILLA_TITLE = "Mozilla Public License Version 2.0"
_GNU_NOTICE = """
This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, {versions}.
"""
_OR_LATER_CLAUSE = (
    "either version {} of the License, or (at your option) any later version"
)
_GFDL_NOTICE = """
Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation
License, Version {} or any later version published by the Free Software Foundation.
"""
# (SPDX identifier, name, version, publication date)
_GNU_LICENSES = [
    ("GPL-1.0", "GNU General Public License", "1", "February 1989"),
    ("GPL-2.0", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL-2.0", "GNU Library General Public License", "2", "June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"),
    ("GFDL-1.2", "GNU Free Documentation License", "1.2", "November 2002"),
    ("GFDL-1.3", "GNU Free Documentation License", "1.3", "3 November 2008"),
]
_CREATIVE_COMMONS_EDITIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}
_CREATIVE_COMMONS_NAMES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _build_gnu_templates(
    spdx_id: str, name: str, version: str, date: str
) -> dict[str, list[str]]:
    only_templates = [
        f"This work is licensed under the {name}, version {version}.",
        f"{name} Version {version}, {date}",
    ]
    if spdx_id.startswith("GFDL"):
        return {
            f"{spdx_id}-only": only_templates,
            f"{spdx_id}-or-later": [_GFDL_NOTICE.format(version)],
        }
    only_templates.append(_GNU_NOTICE.format(name=name, versions=f"version {version}"))
    or_later_notice = _GNU_NOTICE.format(
        name=name, versions=_OR_LATER_CLAUSE.format(version)
    )
    legacy_tag = f"SPDX-License-Identifier: {spdx_id}"
    return {
        f"{spdx_id}-only": [*only_templates, legacy_tag],
        f"{spdx_id}-or-later": [or_later_notice, f"{legacy_tag}+"],
    }


def _build_creative_commons_templates(variant: str, version: str) -> list[str]:
    name = _CREATIVE_COMMONS_NAMES[variant]
    edition = _CREATIVE_COMMONS_EDITIONS[version]
    name = name if version == "4.0" else name.replace("NoDerivatives", "NoDerivs")
    prefix = f"This work is licensed under a Creative Commons {name} {version}"
    return [
        f"Licensed under CC {variant} {version}.",
        f"{prefix} {edition} License.",
        f"{prefix} License.",
    ]


_LICENSE_STATEMENTS = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        _MIT_TERMS,
    ],
    "ISC": ["Licensed under the ISC License.", _ISC_TERMS],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        _APACHE_NOTICE,
        _APACHE_TITLE,
    ],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", _BSD_TERMS],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        _BSD_TERMS + _BSD_THIRD_CLAUSE,
    ],
    "MPL-2.0": [
        "Licensed under the Mozilla Public License, Version 2.0.",
        _MOZILLA_NOTICE,
        _MOZILLA_TITLE,
    ],
    **{
        spdx_id: statements
        for entry in _GNU_LICENSES
        for spdx_id, statements in _build_gnu_templates(*entry).items()
    },
    **{
        f"CC-{variant}-{version}": _build_creative_commons_templates(variant, version)
        for variant in _CREATIVE_COMMONS_NAMES
        for version in _CREATIVE_COMMONS_EDITIONS
    },
    "CC0-1.0": [
        "This work is dedicated to the public domain under CC0 1.0.",
        "CC0 1.0 Universal",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
}

TEMPLATES = {
    **{
        spdx_id: [*statements, f"SPDX-License-Identifier: {spdx_id}"]
        for spdx_id, statements in _LICENSE_STATEMENTS.items()
    },
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
}
