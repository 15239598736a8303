"""Licence texts, notices and statements to compare texts with."""

from pathlib import Path

# Licence identifiers with the names that statements use.
NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License"],
    "MIT": ["the MIT License"],
    "GPL-1.0": ["the GNU General Public License, version 1"],
    "GPL-2.0": ["the GNU General Public License, version 2", "version 2 of the GNU General Public License",
                "the GNU GPL v2", "the GNU GPLv2", "the GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "version 3 of the GNU General Public License",
                "the GNU GPL v3", "the GNU GPLv3", "the GPLv3"],
    "LGPL-2.0": ["the GNU Library General Public License, version 2"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1", "the GNU LGPL v2.1", "the LGPLv2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "the GNU LGPL v3", "the LGPLv3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the GNU AGPL v3", "the AGPLv3"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-clause BSD license", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-clause BSD license", "the New BSD License"],
    "ISC": ["the ISC License"],
    "CC0-1.0": ["CC0 1.0", "the Creative Commons Zero v1.0 Universal license"],
    "CC-BY-4.0": ["CC BY 4.0", "the Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "the Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "the Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "the Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0",
                        "the Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0",
                        "the Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
}
STATEMENTS = ["Licensed under {}.", "Released under {}.", "This work is licensed under {}.",
              "Distributed under the terms of {}."]
# What most other wordings have in common.
PHRASES = ["under {}", "under the terms of {}", "under the terms and conditions of {}"]
# Notices that stand at the head of files.
NOTICES = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
conditions:""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
}

# Licences whose notices differ in the name and version only.
GNU = {"GPL-1.0": ("General", "1"), "GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"),
       "LGPL-2.0": ("Library General", "2"), "LGPL-2.1": ("Lesser General", "2.1"),
       "LGPL-3.0": ("Lesser General", "3"), "AGPL-3.0": ("Affero General", "3")}
_GNU_START = "is free software: you can redistribute it and/or modify it under the terms of the GNU {0} Public License "
GNU_NOTICES = [
    _GNU_START + """as published by the Free Software Foundation, either version {1} of the License, or
(at your option) any later version.""",
    _GNU_START + "as published by the Free Software Foundation, version {1} of the License.",
    _GNU_START + "version {1} as published by the Free Software Foundation.",
]


def license_templates() -> list[tuple[str, str]]:
    """(licence, text) of the statements and notices."""
    stated = [(name, statement.format(form)) for name, forms in NAMES.items()
              for form in forms for statement in STATEMENTS]
    notices = [(name, "This program " + notice.format(*words)) for name, words in GNU.items() for notice in GNU_NOTICES]
    return stated + list(NOTICES.items()) + notices


def license_phrases() -> list[tuple[str, str]]:
    """(licence, phrase) of what names a licence within a longer sentence."""
    found = [(name, phrase.format(form)) for name, forms in NAMES.items()
             for form in [*forms, f"the {name} license", f"{name}"] for phrase in PHRASES]
    found += [(name, f"SPDX-License-Identifier: {name}") for name in NAMES]
    found = [x for x in found if len(x[1].replace("-", " ").split()) > 2] + [
        (name, f"licensed under {name}") for name in ("MIT", "ISC")]
    return found + [(name, text.replace("License", "Licence").replace("license", "licence"))
                    for name, text in found if "icense" in text and "SPDX" not in text]


def license_documents() -> list[tuple[str, str]]:
    """(licence, text) of the full licences, without titles, copyright lines and appendices."""
    return [(path.stem, path.read_text(encoding="utf-8"))
            for path in sorted((Path(__file__).parent / "licenses").glob("*.txt"))]
