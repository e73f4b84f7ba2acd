"""License notices by SPDX identifier: whole texts, standard headers, titles and short statements."""

from __future__ import annotations

MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"
)
MIT_FURNISHED = ", and to permit persons to whom the Software is furnished to do so"
MIT_WARRANTY = (
    ' THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE '
    "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
    "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
    "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
BSD_GRANT = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
BSD_CONDITIONS = (
    ": Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution."
)
BSD_NAMES = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)
BSD_WARRANTY = ' THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES'
ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
ISC_WARRANTY = ' THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE'

TEXTS = (
    ("MIT", MIT_GRANT),
    (
        "MIT",
        MIT_GRANT + MIT_FURNISHED + ", subject to the following conditions: The above copyright notice and this permission notice shall be "
        "included in all copies or substantial portions of the Software." + MIT_WARRANTY,
    ),
    ("MIT-0", MIT_GRANT + MIT_FURNISHED + "." + MIT_WARRANTY),
    ("BSD-2-Clause OR BSD-3-Clause", BSD_GRANT),
    ("BSD-2-Clause", BSD_GRANT + BSD_CONDITIONS + BSD_WARRANTY),
    ("BSD-3-Clause", BSD_GRANT + BSD_CONDITIONS + BSD_NAMES + BSD_WARRANTY),
    ("ISC", ISC_GRANT + ", provided that the above copyright notice and this permission notice appear in all copies." + ISC_WARRANTY),
    ("0BSD", ISC_GRANT + "." + ISC_WARRANTY),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
        "compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, "
        "commercial or non-commercial, and by any means.",
    ),
    (
        "Zlib",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable "
        "for any damages arising from the use of this software. Permission is granted to anyone to use this software for any "
        "purpose, including commercial applications, and to alter it and redistribute it freely",
    ),
    (
        "BSL-1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        'accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, '
        "and transmit the Software, and to prepare derivative works of the Software",
    ),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    ),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at",
    ),
    ("MPL-2.0", 'Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor"'),
    (
        "MPL-1.1",
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file '
        "except in compliance with the License.",
    ),
    *(
        (
            f"EPL-{v}",
            f"This program and the accompanying materials are made available under the terms of the Eclipse Public License v{v} which "
            "accompanies this distribution",
        )
        for v in ("1.0", "2.0")
    ),
    *(
        (f"EPL-{v}", f'Eclipse Public License - v {v} THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE ("AGREEMENT").')
        for v in ("1.0", "2.0")
    ),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
)

#: GNU licenses: identifier, name, version, and the date in the title of the whole text.
GNU = (
    ("GPL-1.0", "General", "1", "February 1989"),
    ("GPL-2.0", "General", "2", "June 1991"),
    ("GPL-3.0", "General", "3", "29 June 2007"),
    ("LGPL-2.0", "Library General", "2", "June 1991"),
    ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General", "3", "19 November 2007"),
)
#: Names that follow "under" in a statement, by identifier.
NAMES = (
    ("MIT", "the MIT License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("Apache-2.0", "the Apache License 2.0"),
    ("Apache-2.0", "the Apache 2.0 License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-2-Clause", "the 2-Clause BSD License"),
    ("BSD-2-Clause", "the Simplified BSD License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("BSD-3-Clause", "the 3-Clause BSD License"),
    ("BSD-3-Clause", "the New BSD License"),
    ("ISC", "the ISC License"),
    ("Zlib", "the zlib License"),
    ("Unlicense", "the Unlicense"),
    ("BSL-1.0", "the Boost Software License, Version 1.0"),
    *((f"MPL-{v}", f"the Mozilla Public License{between}{v}") for v in ("1.1", "2.0") for between in (", version ", " ", " v")),
    *((f"EPL-{v}", f"the Eclipse Public License{between}{v}") for v in ("1.0", "2.0") for between in (", version ", " ", " v")),
    ("CC0-1.0", "CC0 1.0"),
    ("CC0-1.0", "the Creative Commons CC0 1.0 Universal"),
)
#: Elements of Creative Commons licenses as in their identifiers and names.
ELEMENTS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
SCOPES = {"1.0": ("Generic",), "2.0": ("Generic",), "2.5": ("Generic",), "3.0": ("Unported",), "4.0": ("International",)}


def gnu_notices():
    for license, name, version, date in GNU:
        full = f"GNU {name} Public License"
        short = license.split("-")[0]
        yield license, f"{full} Version {version}, {date}"
        for start in ("This program is free software: you", "This program is free software; you", "This library is free software; you"):
            terms = f"{start} can redistribute it and/or modify it under the terms of"
            yield f"{license}-or-later", f"{terms} the {full} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
            yield license, f"{terms} the {full} as published by the Free Software Foundation, version {version}."
            yield license, f"{terms} version {version} of the {full} as published by the Free Software Foundation."
        for named in (f"{full}, version {version}", f"{full} v{version}", f"{full} v{license.split('-')[1]}", f"GNU {short} version {version}", f"GNU {short} v{version}", f"{short}v{version}"):
            yield license, f"under the {named}"
            for later in (" or later", " or any later version", ", or (at your option) any later version"):
                yield f"{license}-or-later", f"under the {named}{later}"


def creative_commons_notices():
    for short, name in ELEMENTS:
        for version, scopes in SCOPES.items():
            license = f"CC-{short}-{version}"
            older = name.replace("NoDerivatives", "NoDerivs") if version < "4" else name
            yield license, f"Licensed under CC {short} {version}."
            yield license, f"Licensed under {license}."
            for article in ("a", "the"):
                yield license, f"under {article} Creative Commons {older} {version} License"
                yield from ((license, f"under {article} Creative Commons {older} {version} {scope} License") for scope in scopes)
            yield license, f"This work is licensed under a Creative Commons {older} {version} {scopes[0]} License."


def notices() -> tuple[tuple[str, str], ...]:
    """Identifier and text of every known notice, each text once."""
    found = [*TEXTS, *gnu_notices(), *creative_commons_notices()]
    found += [(license, f"{start} {name}") for license, name in NAMES for start in ("under", "Licensed under", "Released under")]
    found += [("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."), ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3.")]
    gnu = [f"{license}{end}" for license, *_ in GNU for end in ("", "-only", "-or-later")]
    named = [license for license, _ in found if " " not in license and "GPL" not in license]
    found += [(license.removesuffix("-only"), f"SPDX-License-Identifier: {license}") for license in (*gnu, *named)]
    return tuple({text: (license, text) for license, text in found}.values())
