"""Notice templates for the license scan, keyed by SPDX identifier."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A notice text that identifies a license."""

    license: str
    text: str


# Grant clauses, standard headers and common short references for widely used licenses.
_NOTICES = {
    "MIT": [
        "under the MIT License",
        "under the terms of the MIT License",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    ],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    ],
    "BSD-2-Clause": [
        "BSD 2-Clause License",
        """Redistributions in binary form must reproduce the above copyright notice, this list of
        conditions and the following disclaimer in the documentation and/or other materials provided
        with the distribution.""",
    ],
    "BSD-3-Clause": [
        "BSD 3-Clause License",
        """Redistributions in binary form must reproduce the above copyright notice, this list of
        conditions and the following disclaimer in the documentation and/or other materials provided
        with the distribution. Neither the name of the copyright holder nor the names of its
        contributors may be used to endorse or promote products derived from this software without
        specific prior written permission.""",
    ],
    "ISC": [
        "under the ISC License",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ],
    "MPL-2.0": [
        "Mozilla Public License, Version 2.0",
        "Mozilla Public License 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License, Version 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "CC0-1.0": ["CC0 1.0 Universal", "under CC0 1.0"],
    "LicenseRef-All-Rights-Reserved": [
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
    ],
}

# GNU license names and versions, and the notice formats they share.
_GNU_LICENSES = {
    "GPL": ("General Public License", ["2", "3"]),
    "LGPL": ("Lesser General Public License", ["2.1", "3"]),
    "AGPL": ("Affero General Public License", ["3"]),
}
_GNU_NOTICE_FORMATS = [
    "GNU {name}, version {version}",
    "GNU {name} v{version}",
    """is free software: you can redistribute it and/or modify it under the terms of the GNU {name}
    as published by the Free Software Foundation, either version {version} of the License""",
]

# Creative Commons licenses and the full names of their abbreviated terms.
_CC_LICENSES = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
_CC_TERMS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
    "NC": "NonCommercial",
}


def standard_templates() -> list[LicenseTemplate]:
    """Return the built-in notice templates, plus an SPDX tag template for each license."""
    templates = [
        LicenseTemplate(name, text)
        for name, texts in _NOTICES.items()
        for text in texts
    ]
    for family, (name, versions) in _GNU_LICENSES.items():
        templates += [
            LicenseTemplate(
                f"{family}-{float(version)}",
                notice_format.format(name=name, version=version),
            )
            for version in versions
            for notice_format in _GNU_NOTICE_FORMATS
        ]
    for terms in _CC_LICENSES:
        full_name = "-".join(_CC_TERMS[term] for term in terms.split("-"))
        templates += [
            LicenseTemplate(f"CC-{terms}-{version}", f"{name} {version}")
            for version in ("3.0", "4.0")
            for name in (f"CC {terms}", f"Creative Commons {full_name}")
        ]
    licenses = dict.fromkeys(template.license for template in templates)
    return templates + [
        LicenseTemplate(name, f"SPDX-License-Identifier: {name}") for name in licenses
    ]
