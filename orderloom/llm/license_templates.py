"""Default phrases and notice templates for license detection."""

# (label, license name) pairs, matched wherever the name's words appear consecutively.
PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)

# (label, sentence) pairs from the standard notices of common licenses.
TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("all-rights-reserved", "All rights reserved"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "SPDX-License-Identifier: Apache"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    ("bsd", "SPDX-License-Identifier: BSD"),
    ("cc-by", "CC BY 4.0"),
    ("cc-by", "Creative Commons Attribution 4.0"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal"),
    ("gpl", "This work is licensed under the GNU General Public License"),
    (
        "gpl",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ),
    ("gpl", "SPDX-License-Identifier: GPL"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "Released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
