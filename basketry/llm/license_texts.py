"""Wordings by which common licenses are recognized: names with their version, identifiers, headers and grants.

A full license text is found by its title, or by its grant if it has no title of its own. Headers of the GNU licenses
are cut so that another license of the family, or another version, has less than 0.8 of their shingles.
"""

from __future__ import annotations

# One-line notices.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
}

_TEXTS = {
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD-2-Clause": [
        "BSD 2-Clause License",
        # Further clauses would stand between these sentences.
        "other materials provided with the distribution. This software is provided by",
    ],
    "BSD-3-Clause": [
        "BSD 3-Clause License",
        "nor the names of its contributors may be used to endorse or promote products derived from this software without "
        "specific prior written permission",
        "The name of the author may not be used to endorse or promote products derived from this software without specific "
        "prior written permission",
    ],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License, v 2.0", "Eclipse Public License, Version 2.0"],
    "ISC": [
        "ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "MIT": [
        "MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License, Version 2.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "Zlib": [
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software",
    ],
}

_GNU = {
    "AGPL-3.0": ("Affero General", "3"),
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}


def _wordings() -> dict[str, list[str]]:
    found = {name: list(texts) for name, texts in _TEXTS.items()}
    for name, (kind, version) in _GNU.items():
        title = f"GNU {kind} Public License"
        found[name] = [
            f"{title}, version {version}",
            f"{title} v{version}",
            f"terms of the {title} as published by the Free Software Foundation, either version {version} of the License",
        ]
        found[name] += [f"SPDX-License-Identifier: {name}-{extent}" for extent in ("only", "or-later")]
    for code, title in _CREATIVE_COMMONS.items():
        found[f"CC-{code}-4.0"] = [f"CC {code} 4.0", f"Creative Commons {title} 4.0"]
    for name, texts in found.items():
        texts.append(f"SPDX-License-Identifier: {name}")
    for name, notice in NOTICES.items():
        found[name].append(notice)
    return found


WORDINGS = _wordings()
