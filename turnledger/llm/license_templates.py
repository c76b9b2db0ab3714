"""Default text templates for license detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """License text reported as ``label`` when the fraction of words matched in order is at least ``min_score``."""

    label: str
    text: str
    min_score: float = 1.0
    is_base: bool = False


# License names that count as base mentions (``is_base``).
BASE_PHRASES = (
    Template("gpl", "GNU General Public License", is_base=True),
    Template("apache", "Apache License", is_base=True),
    Template("cc-by", "CC BY", is_base=True),
    Template("mit", "MIT License", is_base=True),
)

# Additional names and identifiers, which must match word for word.
NAME_TEMPLATES = (
    Template("agpl", "GNU Affero General Public License"),
    Template("all-rights-reserved", "All rights reserved"),
    Template("apache", "SPDX-License-Identifier: Apache"),
    Template("bsd", "SPDX-License-Identifier: BSD"),
    Template("cc-by", "Creative Commons Attribution"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0"),
    Template("gpl", "SPDX-License-Identifier: GPL"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template("mpl", "Mozilla Public License"),
)

# The opening sentences of the licenses' standard notices, which are often reflowed or edited.
_NOTICE_TEXTS = {
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
        is hereby granted""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at""",
    "unlicense": "This is free and unencumbered software released into the public domain",
}
NOTICE_TEMPLATES = tuple(
    Template(label, text, min_score=0.75) for label, text in _NOTICE_TEXTS.items()
)

DEFAULT_TEMPLATES = BASE_PHRASES + NAME_TEMPLATES + NOTICE_TEMPLATES
