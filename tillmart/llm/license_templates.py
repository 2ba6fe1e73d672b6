"""Standard licence notice templates, keyed by SPDX identifier."""

PROPRIETARY = "LicenseRef-All-Rights-Reserved"

# Licence names as they appear in one-line notices.
NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3",),
    "Apache-2.0": ("Apache License, Version 2.0", "the Apache 2.0 License"),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0"),
    "CC-BY-NC-ND-4.0": ("CC BY-NC-ND 4.0",),
    "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0",),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0"),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "GPL-2.0": ("GNU General Public License, version 2",),
    "GPL-3.0": ("GNU General Public License, version 3",),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3",),
    "MIT": ("under the MIT License",),
    "MPL-2.0": ("Mozilla Public License, Version 2.0",),
    PROPRIETARY: ("All rights reserved",),
}

# Each licence's opening paragraph or recommended file header.
PARAGRAPHS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without
        modification, are permitted provided that the following conditions are met: 1.
        Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. 2. Redistributions in binary form must reproduce
        the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution.""",
    "GPL-2.0": """you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation; either version 2 of the License""",
    "GPL-3.0": """you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation, either version 3 of the License""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v.
        2.0. If a copy of the MPL was not distributed with this file""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}
PARAGRAPHS[
    "BSD-3-Clause"
] = f"""{PARAGRAPHS["BSD-2-Clause"]} 3. Neither the name of the copyright
    holder nor the names of its contributors may be used to endorse or promote products derived from
    this software without specific prior written permission."""

TEMPLATES = (
    *[(license, name) for license, names in NAMES.items() for name in names],
    *PARAGRAPHS.items(),
    *[
        (license, f"SPDX-License-Identifier: {license}")
        for license in sorted({*NAMES, *PARAGRAPHS} - {PROPRIETARY})
    ],
)
"""``(license, template_text)`` pairs."""
