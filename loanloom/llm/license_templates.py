"""Text templates for detecting common licenses, with the family each license belongs to."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """One text variant of a `license`, with its `family`, such as permissive or copyleft."""

    license: str
    family: str
    text: str


# Format strings for notices that grant a license by name.
_GRANT_FORMATS = (
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "This work is licensed under {}",
)

# (SPDX identifier, family, name as it appears in a grant notice) for each license.
_NAMED_LICENSES = (
    ("MIT", "permissive", "the MIT License"),
    ("Apache-2.0", "permissive", "the Apache License, Version 2.0"),
    ("BSD-2-Clause", "permissive", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "permissive", "the BSD 3-Clause License"),
    ("ISC", "permissive", "the ISC License"),
    ("CC-BY-4.0", "permissive", "CC BY 4.0"),
    ("MPL-2.0", "copyleft", "the Mozilla Public License, version 2.0"),
    ("GPL-2.0", "copyleft", "the GNU General Public License, version 2"),
    ("GPL-3.0", "copyleft", "the GNU General Public License, version 3"),
    ("LGPL-3.0", "copyleft", "the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "copyleft", "the GNU Affero General Public License, version 3"),
    ("CC-BY-SA-4.0", "copyleft", "CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "restricted", "CC BY-NC 4.0"),
    ("CC-BY-NC-SA-4.0", "restricted", "CC BY-NC-SA 4.0"),
    ("CC-BY-ND-4.0", "restricted", "CC BY-ND 4.0"),
    ("CC-BY-NC-ND-4.0", "restricted", "CC BY-NC-ND 4.0"),
    ("CC0-1.0", "public domain", "CC0 1.0"),
    ("Unlicense", "public domain", "the Unlicense"),
)

_GNU_GRANT = """This program is free software: you can redistribute it and/or modify it under the
    terms of the GNU {} Public License as published by the Free Software Foundation, either version
    {} of the License, or (at your option) any later version."""

# The most distinctive paragraph from each license's full text or standard header.
_LICENSE_PARAGRAPHS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without
        modification, are permitted provided that the following conditions are met:""",
    "BSD-3-Clause": """Neither the name of the copyright holder nor the names of its contributors
        may be used to endorse or promote products derived from this software without specific
        prior written permission.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "GPL-2.0": _GNU_GRANT.format("General", 2),
    "GPL-3.0": _GNU_GRANT.format("General", 3),
    "LGPL-3.0": _GNU_GRANT.format("Lesser General", 3),
    "AGPL-3.0": _GNU_GRANT.format("Affero General", 3),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

TEMPLATES = (
    LicenseTemplate("All-Rights-Reserved", "restricted", "All rights reserved."),
    *(
        LicenseTemplate(spdx_id, family, text)
        for spdx_id, family, name in _NAMED_LICENSES
        for text in (
            *(grant_format.format(name) for grant_format in _GRANT_FORMATS),
            f"SPDX-License-Identifier: {spdx_id}",
            _LICENSE_PARAGRAPHS.get(spdx_id),
        )
        if text
    ),
)
