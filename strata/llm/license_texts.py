"""The wording of common licence notices, and the full texts of common licences.

Related licences share most of their words. ``REQUIRED`` has phrases without which
a passage is no notice of a template; "|" stands between equivalent ones.
"""

from __future__ import annotations

from pathlib import Path

NOTICES = {
    "MIT": "Released under the MIT License.",
    "MIT-text": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:""",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
}
REQUIRED = {
    "MIT": ("MIT License",),
    "Apache-2.0": ("Apache License", "2.0"),
    "MPL-2.0": ("Mozilla Public License", "2.0"),
    "Apache-2.0-full": ("Version 2.0, January 2004",),
    "BSD-2-Clause-full": ("Redistributions in binary form",),
    "BSD-3-Clause-full": ("Neither the name|The name of|The names of",),
    "CC-BY-SA-4.0-full": ("Attribution-ShareAlike 4.0 International",),
    "CC0-1.0-full": ("CC0 1.0 Universal",),
    "GPL-1.0-full": ("GNU General Public License Version 1",),
    "GPL-2.0-full": ("GNU General Public License Version 2",),
    "GPL-3.0-full": ("GNU General Public License Version 3",),
    "ISC-full": ("provided that the above copyright notice",),
    "LGPL-2.0-full": ("GNU Library General Public License Version 2",),
    "LGPL-2.1-full": ("GNU Lesser General Public License Version 2.1",),
    "LGPL-3.0-full": ("GNU Lesser General Public License Version 3",),
    "MIT-full": ("The above copyright notice and this permission notice",),
    "MPL-1.1-full": ("Mozilla Public License Version 1.1",),
    "MPL-2.0-full": ("Mozilla Public License Version 2.0",),
}


def _add(name: str, text: str, *required: str) -> None:
    NOTICES[name], REQUIRED[name] = text, required


for _name, _title in {"ISC": "ISC License", "BSD-2-Clause": "BSD 2-Clause License", "BSD-3-Clause": "BSD 3-Clause License"}.items():
    _add(_name, f"Licensed under the {_title}.", _title)
_add("Unlicense", "This is free and unencumbered software released into the public domain.", "unencumbered software")
_add("Apache-2.0-text", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at""", "Apache License", "2.0")
_add("CC0-1.0", "Licensed under CC0 1.0.", "CC0 1.0")
_add("CC0-1.0-text", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.", "waived all copyright")

for _short, _title, _versions in (("GPL", "GNU General", "1 2 3"), ("LGPL", "GNU Library General", "2"), ("LGPL", "GNU Lesser General", "2.1 3"), ("AGPL", "GNU Affero General", "3")):
    for _version in _versions.split():
        _name = f"{_short}-{_version if '.' in _version else _version + '.0'}"
        _told = f"{_title} Public License", f"version {_version}|v{_version}"
        _add(_name, f"This work is licensed under the {_title} Public License, version {_version}.", *_told)
        _add(
            "GPL-text" if _name == "GPL-3.0" else f"{_name}-text",
            f"This program is free software: you can redistribute it and/or modify it under the terms of the {_title} Public License as published by the Free Software Foundation, "
            f"either version {_version} of the License, or (at your option) any later version.", *_told,
        )

_ATTRIBUTION = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
for _kind in ("BY", "BY-NC", "BY-SA", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        _title = "-".join(_ATTRIBUTION[x] for x in _kind.split("-"))
        _where = "International" if _version == "4.0" else "Unported"
        _add(f"CC-{_kind}-{_version}", f"Licensed under CC {_kind} {_version}.", f"CC {_kind} {_version}")
        _add(f"CC-{_kind}-{_version}-text", f"This work is licensed under a Creative Commons {_title} {_version} {_where} License.", f"Commons {_title} {_version}")

# the identifiers that source files carry in one line, and headings
for _name in [x for x in NOTICES if x != "BSD" and not x.endswith("-text")]:
    for _id in (_name, f"{_name}-only", f"{_name}-or-later") if "GPL" in _name else (_name,):
        _add(f"{_id}-spdx", f"SPDX-License-Identifier: {_id}", f"Identifier {_id}")
_add("MIT-title", "The MIT License (MIT)", "MIT License MIT")
_add("MIT-heading", "MIT License Copyright (c)", "MIT License Copyright")

#: Templates by name: "-full" marks the full text of a licence.
TEMPLATES = NOTICES | {f"{path.stem}-full": path.read_text("utf-8") for path in sorted((Path(__file__).parent / "licenses").glob("*.txt"))}
