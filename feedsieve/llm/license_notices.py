"""Default phrases and templates for the licence scan, as (label, text) pairs."""

# Phrases that must match word for word.
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

# Common short notices for well-known licences, and the opening words of their standard headers.
TEMPLATES = (
    ("agpl", "Affero General Public License"),
    ("apache", "under the Apache License"),
    ("apache", "Apache License 2.0"),
    ("apache", "SPDX-License-Identifier: Apache"),
    (
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License.",
    ),
    ("bsd", "under the BSD License"),
    ("bsd", "SPDX-License-Identifier: BSD"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    ("cc-by", "Creative Commons Attribution"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0"),
    ("cc0", "CC0 Public Domain"),
    ("gpl", "GNU General Public License"),
    ("gpl", "SPDX-License-Identifier: GPL"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    ("lgpl", "Lesser General Public License"),
    ("mit", "under the MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    ("mpl", "Mozilla Public License"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
