import sys

from quotawise.cli import main

sys.exit(main())
