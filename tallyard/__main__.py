from tallyard.cli import main

raise SystemExit(main())
